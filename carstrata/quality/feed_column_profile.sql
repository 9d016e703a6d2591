SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, CAST(NULL AS INTEGER) AS max_length
FROM feed_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        consumo_misto_wltp_l100km, consumo_elettrico_kwh100km, autonomia_elettrica_km,
        emissioni_co2_gkm, accelerazione_0_100_s, autonomia_km))
GROUP BY column_name
UNION ALL
SELECT column_name, count(*), count(*) - count(value), count(DISTINCT value), NULL, NULL, NULL,
    CAST(max(length(value)) AS INTEGER)
FROM feed_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (marca, modello, motorizzazione))
GROUP BY column_name
UNION ALL
SELECT 'id', count(*), count(*) - count(id), count(DISTINCT id), NULL, NULL, NULL, NULL FROM feed_records
