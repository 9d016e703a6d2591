SELECT *, n_dropped / n_records AS drop_rate,
    sum(n_dropped) OVER prior_week / sum(n_records) OVER prior_week AS prior_week_rate
FROM (
    SELECT CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_day, count(*) AS n_records,
        count(*) - count(id) AS n_failed_id, count(*) - count(marca) AS n_failed_marca,
        count(*) FILTER (id IS NULL OR marca IS NULL) AS n_dropped
    FROM feed_records GROUP BY ALL
)
WINDOW prior_week AS (ORDER BY arrival_day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
