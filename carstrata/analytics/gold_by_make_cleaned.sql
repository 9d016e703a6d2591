WITH current_reports AS (
    SELECT * FROM report_versions
    QUALIFY sent_at IS NULL
        OR row_number() OVER (PARTITION BY id, sent_at ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
), single_specs AS (
    SELECT id, marca, modello, max(potenza_cv) AS potenza_cv, max(velocita_max_kmh) AS velocita_max_kmh,
        max(prezzo_base_eur) AS prezzo_base_eur
    FROM vehicle_specs GROUP BY ALL
), spellings AS (
    SELECT marca,
        first(marca) OVER (PARTITION BY lower(nfc_normalize(trim(marca, ' '))) ORDER BY count(*) DESC, marca) AS main
    FROM valid_records GROUP BY marca
)
SELECT main AS marca, count(*) AS n_veicoli,
    rounded_mean(potenza_cv, 1) AS potenza_media_cv,
    rounded_mean(accelerazione_0_100_s, 1) AS media_0_100_s,
    rounded_mean(velocita_max_kmh, 1) AS media_velocita_max,
    rounded_mean(prezzo_base_eur, 0) AS media_prezzo_eur
FROM current_reports LEFT JOIN single_specs USING (id, marca, modello) JOIN spellings USING (marca)
GROUP BY main
