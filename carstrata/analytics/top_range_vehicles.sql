SELECT tipo_di_alimentazione, classe_potenza,
    CAST(row_number() OVER (PARTITION BY tipo_di_alimentazione, classe_potenza ORDER BY median_range_km DESC, id)
        AS INTEGER) AS range_rank,
    id, median_range_km, n_rows
FROM (
    SELECT tipo_di_alimentazione, classe_potenza, id, median(autonomia_km) AS median_range_km, count(*) AS n_rows
    FROM silver WHERE autonomia_km IS NOT NULL GROUP BY ALL
)
QUALIFY range_rank <= 10
