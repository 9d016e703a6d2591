WITH figures AS (
    SELECT file_path, line_no, id, tipo_di_alimentazione, measure_name, measure_value
    FROM valid_records UNPIVOT (measure_value FOR measure_name IN (
        consumo_misto_wltp_l100km, consumo_elettrico_kwh100km, autonomia_elettrica_km,
        emissioni_co2_gkm, accelerazione_0_100_s, autonomia_km))
), quartiles AS (
    SELECT tipo_di_alimentazione, measure_name,
        list(measure_value ORDER BY measure_value)[CAST(ceil(count(*) / 4) AS BIGINT)] AS q1,
        list(measure_value ORDER BY measure_value)[CAST(ceil(3 * count(*) / 4) AS BIGINT)] AS q3
    FROM figures GROUP BY tipo_di_alimentazione, measure_name
)
SELECT * FROM figures JOIN quartiles USING (tipo_di_alimentazione, measure_name)
WHERE q1 - measure_value > 3 * (q3 - q1) + 1e-9 OR measure_value - q3 > 3 * (q3 - q1) + 1e-9
