WITH stages AS (
    SELECT unnest(['first_run', 'update']) AS stage, potenza_cv, prezzo_base_eur FROM silver
    UNION ALL
    SELECT 'full_refresh', potenza_cv, prezzo_base_eur
    FROM valid_records LEFT JOIN newest_specs USING (id, marca, modello)
)
SELECT stage,
    CASE WHEN potenza_cv <= 100 THEN 'Lenta' WHEN potenza_cv <= 200 THEN 'Media' ELSE 'Veloce' END AS classe_potenza,
    count(*) AS n_veicoli,
    rounded_mean(potenza_cv, 1) AS potenza_media_cv,
    rounded_mean(prezzo_base_eur, 0) AS media_prezzo_eur
FROM stages GROUP BY stage, classe_potenza
