WITH figures AS (
    SELECT file_path, line_no, id, measure_name, measure_value
    FROM valid_records UNPIVOT (measure_value FOR measure_name IN (
        consumo_misto_wltp_l100km, consumo_elettrico_kwh100km, autonomia_elettrica_km,
        emissioni_co2_gkm, accelerazione_0_100_s, autonomia_km))
    WHERE measure_value > 0
),
medians AS (
    SELECT id, measure_name, list_sort(list(measure_value))[(count(*) + 1) // 2] AS usual_value
    FROM figures GROUP BY ALL
)
SELECT figures.*, usual_value,
    CASE
        WHEN measure_value / usual_value BETWEEN 8 AND 12.5 THEN measure_value / 10
        WHEN usual_value / measure_value BETWEEN 8 AND 12.5 THEN measure_value * 10
    END AS proposed_value
FROM figures JOIN medians USING (id, measure_name)
WHERE proposed_value IS NOT NULL
