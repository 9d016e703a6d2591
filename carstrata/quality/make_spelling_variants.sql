SELECT marca, n_records, first(marca) OVER (make ORDER BY n_records DESC, marca) AS main_marca,
    count(*) OVER make AS n_spellings, CAST(sum(n_records) OVER make AS BIGINT) AS n_make_records
FROM (SELECT marca, count(*) AS n_records FROM valid_records GROUP BY marca)
WINDOW make AS (PARTITION BY lower(nfc_normalize(trim(marca, ' '))))
