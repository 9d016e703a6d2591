SELECT *, (n_dropped - n_records * usual_rate) / nullif(sqrt(n_records * usual_rate * (1 - usual_rate)), 0)
    AS deviations
FROM (
    SELECT file_path, min(arrived_at) AS arrived_at, count(*) AS n_records, count(*) - count(id) AS n_failed_id,
        count(*) - count(marca) AS n_failed_marca, count(*) FILTER (id IS NULL OR marca IS NULL) AS n_dropped,
        (SELECT count(*) FILTER (id IS NULL OR marca IS NULL) / count(*) FROM feed_records) AS usual_rate
    FROM feed_records GROUP BY file_path
)
WHERE deviations > 5 AND n_dropped >= 5
