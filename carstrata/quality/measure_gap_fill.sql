WITH reported AS (
    SELECT DISTINCT file_path, line_no, id, arrived_at, motorizzazione,
        [consumo_misto_wltp_l100km, consumo_elettrico_kwh100km, autonomia_elettrica_km,
            emissioni_co2_gkm, accelerazione_0_100_s, autonomia_km] AS figures
    FROM valid_records
),
filled AS (
    SELECT *,
        [last_value(figures[1] IGNORE NULLS) OVER so_far, last_value(figures[2] IGNORE NULLS) OVER so_far,
            last_value(figures[3] IGNORE NULLS) OVER so_far, last_value(figures[4] IGNORE NULLS) OVER so_far,
            last_value(figures[5] IGNORE NULLS) OVER so_far, last_value(figures[6] IGNORE NULLS) OVER so_far] AS known
    FROM reported WINDOW so_far AS (PARTITION BY id ORDER BY arrived_at, file_path, line_no)
)
SELECT file_path, line_no, id,
    known[1] AS consumo_misto_wltp_l100km, known[2] AS consumo_elettrico_kwh100km, known[3] AS autonomia_elettrica_km,
    known[4] AS emissioni_co2_gkm, known[5] AS accelerazione_0_100_s, known[6] AS autonomia_km,
    CAST(list_count(known) - list_count(figures) AS INT) AS n_filled,
    CASE WHEN known[1] IS NULL AND known[2] IS NOT NULL THEN 'Elettrico' WHEN known[3] IS NOT NULL THEN 'PHEV'
        WHEN contains(motorizzazione, 'Hybrid') THEN 'Ibrido' ELSE 'Termico' END AS tipo_di_alimentazione
FROM filled
