SELECT tipo_di_alimentazione, n_raw, n_dropped, coalesce(unmatched, 0) AS n_unmatched,
    coalesce(stored, 0) - n_raw + n_dropped AS n_added, coalesce(stored, 0) AS n_silver, raw_mean_co2, silver_mean_co2
FROM (
    SELECT tipo_di_alimentazione, count(*) AS n_raw, count(*) FILTER (id IS NULL OR marca IS NULL) AS n_dropped,
        avg(emissioni_co2_gkm) AS raw_mean_co2
    FROM records GROUP BY ALL
) LEFT JOIN (
    SELECT tipo_di_alimentazione, count(*) AS stored, count(*) FILTER (NOT has_specs) AS unmatched,
        avg(emissioni_co2_gkm) AS silver_mean_co2
    FROM silver GROUP BY ALL
) USING (tipo_di_alimentazione)
