-- Views shared by the cross-check statements.
WITH
feed_nonblank AS (
    SELECT *,
        -- DuckDB tolerates NaN, Infinity and trailing commas, which the JSON standard doesn't.
        NOT (json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        ) AS is_broken
    FROM feed_lines WHERE trim(line_text, ' ') <> ''
),
feed_members AS (
    SELECT file_path, line_no, arrived_at, m.key, m.type, m.value ->> '$' AS text
    FROM feed_nonblank, json_each(CASE WHEN is_broken THEN '{}' ELSE line_text END) AS m
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no, m.key ORDER BY m.id DESC) = 1
),
spec_fields AS (
    SELECT file_path, line_no, line_text, column_no, len(fields) AS n_fields,
        ['id', 'marca', 'modello', 'potenza_cv', 'velocita_max_kmh', 'prezzo_base_eur'][column_no] AS key,
        nullif(CASE WHEN fields[column_no] LIKE '"%"' THEN replace(fields[column_no][2:-2], '""', '"')
            ELSE fields[column_no] END, '') AS text
    FROM (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields,
            unnest([1, 2, 3, 4, 5, 6]) AS column_no
        FROM spec_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    )
),
feed_values AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN number IS NOT NULL AND try_cast(text AS DECIMAL(38, 18)) % 1 = 0
            THEN try_cast(try_cast(text AS DECIMAL(38, 18)) AS BIGINT) END AS whole
    FROM feed_members
),
spec_values AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN number IS NOT NULL AND try_cast(text AS DECIMAL(38, 18)) % 1 = 0
            THEN try_cast(try_cast(text AS DECIMAL(38, 18)) AS BIGINT) END AS whole
    FROM spec_fields
),
landed AS (
    SELECT file_path, line_no, l.arrived_at, is_broken,
        max(whole) FILTER (key = 'id') AS id,
        max(text) FILTER (key = 'marca') AS marca,
        max(text) FILTER (key = 'modello') AS modello,
        max(text) FILTER (key = 'motorizzazione') AS motorizzazione,
        max(number) FILTER (key = 'consumo_misto_wltp_l100km') AS consumo_misto_wltp_l100km,
        max(number) FILTER (key = 'consumo_elettrico_kwh100km') AS consumo_elettrico_kwh100km,
        max(number) FILTER (key = 'autonomia_elettrica_km') AS autonomia_elettrica_km,
        max(number) FILTER (key = 'emissioni_co2_gkm') AS emissioni_co2_gkm,
        max(number) FILTER (key = 'accelerazione_0_100_s') AS accelerazione_0_100_s,
        max(number) FILTER (key = 'autonomia_km') AS autonomia_km
    FROM feed_nonblank AS l LEFT JOIN feed_values USING (file_path, line_no)
    GROUP BY ALL
),
loaded_specs AS (
    SELECT max(whole) FILTER (key = 'id') AS id,
        max(text) FILTER (key = 'marca') AS marca,
        max(text) FILTER (key = 'modello') AS modello,
        max(number) FILTER (key = 'potenza_cv') AS potenza_cv,
        max(number) FILTER (key = 'velocita_max_kmh') AS velocita_max_kmh,
        max(number) FILTER (key = 'prezzo_base_eur') AS prezzo_base_eur
    FROM spec_values GROUP BY file_path, line_no
),
records AS (
    SELECT *,
        coalesce(
            if(consumo_misto_wltp_l100km IS NULL AND consumo_elettrico_kwh100km IS NOT NULL, 'Elettrico', NULL),
            if(autonomia_elettrica_km IS NOT NULL, 'PHEV', NULL),
            if(contains(motorizzazione, 'Hybrid'), 'Ibrido', 'Termico')
        ) AS tipo_di_alimentazione,
        coalesce(emissioni_co2_gkm = 0, false) AS zero_emissioni
    FROM $feed
),
valid_records AS (SELECT * FROM records WHERE id IS NOT NULL AND marca IS NOT NULL),
report_versions AS (
    SELECT *, count(*) OVER copies AS n_copies FROM valid_records
    WINDOW copies AS (
        PARTITION BY id, marca, modello, motorizzazione, consumo_misto_wltp_l100km, consumo_elettrico_kwh100km,
            autonomia_elettrica_km, emissioni_co2_gkm, accelerazione_0_100_s, autonomia_km, sent_at
    )
    QUALIFY row_number() OVER (copies ORDER BY arrived_at, file_path, line_no) = 1
),
joined AS (
    SELECT * EXCLUDE (matched), matched IS NOT NULL AS has_specs,
        CASE WHEN potenza_cv <= 100 THEN 'Lenta' WHEN potenza_cv <= 200 THEN 'Media' ELSE 'Veloce' END AS classe_potenza
    FROM records LEFT JOIN (SELECT *, true AS matched FROM $specs) USING (id, marca, modello)
),
silver AS (SELECT * FROM joined WHERE id IS NOT NULL AND marca IS NOT NULL),
golds AS (
    SELECT gold_table, group_value, count(*) AS n_veicoli,
        rounded_mean(potenza_cv, 1) AS potenza_media_cv,
        rounded_mean(accelerazione_0_100_s, 1) AS media_0_100_s,
        if(gold_table <> 'gold_per_alimentazione', rounded_mean(velocita_max_kmh, 1), NULL) AS media_velocita_max,
        rounded_mean(prezzo_base_eur, 0) AS media_prezzo_eur,
        if(gold_table = 'gold_per_alimentazione', rounded_mean(consumo_misto_wltp_l100km, 1), NULL)
            AS media_consumo_misto,
        if(gold_table = 'gold_per_alimentazione', rounded_mean(consumo_elettrico_kwh100km, 1), NULL)
            AS media_consumo_elettrico,
        if(gold_table = 'gold_per_alimentazione', rounded_mean(emissioni_co2_gkm, 1), NULL) AS media_co2_gkm
    FROM (
        SELECT *, unnest(['gold_per_alimentazione', 'gold_per_marca', 'gold_per_classe_potenza']) AS gold_table,
            unnest([tipo_di_alimentazione, marca, classe_potenza]) AS group_value
        FROM silver
    )
    GROUP BY gold_table, group_value
),
editions AS (
    SELECT published_at, row_number() OVER by_age AS edition_no, lead(published_at) OVER by_age AS replaced_at
    FROM (SELECT DISTINCT published_at FROM spec_editions) WINDOW by_age AS (ORDER BY published_at)
),
edition_keys AS (
    SELECT published_at, edition_no, replaced_at, id, marca, modello, max(potenza_cv) AS potenza_cv,
        max(velocita_max_kmh) AS velocita_max_kmh, max(prezzo_base_eur) AS prezzo_base_eur
    FROM spec_editions JOIN editions USING (published_at)
    WHERE id IS NOT NULL AND marca IS NOT NULL AND modello IS NOT NULL
    GROUP BY ALL
),
newest_specs AS (
    SELECT * EXCLUDE (published_at) FROM spec_editions
    WHERE published_at = (SELECT max(published_at) FROM spec_editions)
)
