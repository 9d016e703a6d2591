SELECT unnest(['id_valido', 'marca valida']) AS rule_name, n_checked,
    unnest([with_id, with_make]) AS n_passed, unnest([n_checked - with_id, n_checked - with_make]) AS n_failed,
    n_checked - n_kept AS n_dropped, n_kept
FROM (
    SELECT count(*) AS n_checked, count(id) AS with_id, count(marca) AS with_make,
        count(*) FILTER (id IS NOT NULL AND marca IS NOT NULL) AS n_kept
    FROM joined
)
