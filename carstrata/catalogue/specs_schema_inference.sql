WITH filled AS (
    SELECT column_no, number, regexp_full_match(text, ' *[+-]?\d+ *') AS is_digits, whole
    FROM spec_values WHERE trim(text, ' ') <> ''
)
SELECT column_no, column_name,
    CASE WHEN count(is_digits) = 0 OR count(number) < count(is_digits) THEN 'string'
        WHEN NOT bool_and(is_digits AND whole IS NOT NULL) THEN 'double'
        WHEN bool_and(whole BETWEEN -2147483648 AND 2147483647) THEN 'int'
        ELSE 'bigint' END AS inferred_type,
    count(is_digits) AS n_values,
    (SELECT count(*) FROM loaded_specs) - count(is_digits) AS n_missing,
    count(is_digits) - count(number) AS n_non_numeric
FROM (VALUES (1, 'id'), (2, 'marca'), (3, 'modello'),
        (4, 'potenza_cv'), (5, 'velocita_max_kmh'), (6, 'prezzo_base_eur'))
    AS names(column_no, column_name)
LEFT JOIN filled USING (column_no)
GROUP BY column_no, column_name
