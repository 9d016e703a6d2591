SELECT key AS key_name, count(*) AS n_records,
    count(*) FILTER (type = 'NULL') AS n_null,
    count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (type = 'VARCHAR') AS n_string,
    count(*) FILTER (type = 'BOOLEAN') AS n_boolean,
    count(*) FILTER (type IN ('OBJECT', 'ARRAY')) AS n_nested,
    min(arrived_at) AS first_seen_at
FROM feed_members GROUP BY key
