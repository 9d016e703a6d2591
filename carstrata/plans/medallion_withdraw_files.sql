WITH files AS (
    SELECT file_path, 5 * count_if(id IS NULL OR marca IS NULL) <= count(*) AS stays FROM records GROUP BY file_path
)
SELECT gold_table, group_value, count(*) FILTER (NOT stays) AS n_withdrawn, count(*) FILTER (stays) AS n_veicoli,
    rounded_mean(power, 1) AS potenza_media_cv, rounded_mean(sprint, 1) AS media_0_100_s,
    rounded_mean(price, 0) AS media_prezzo_eur
FROM (
    SELECT stays, if(stays, potenza_cv, NULL) AS power, if(stays, accelerazione_0_100_s, NULL) AS sprint,
        if(stays, prezzo_base_eur, NULL) AS price,
        unnest(['gold_per_alimentazione', 'gold_per_marca', 'gold_per_classe_potenza']) AS gold_table,
        unnest([tipo_di_alimentazione, marca, classe_potenza]) AS group_value
    FROM silver JOIN files USING (file_path)
)
GROUP BY gold_table, group_value
