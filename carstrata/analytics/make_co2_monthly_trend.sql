SELECT DISTINCT marca, arrival_month,
    count(*) OVER (make RANGE CURRENT ROW) AS n_records,
    avg(co2) OVER (PARTITION BY marca, arrival_month) AS mean_co2,
    avg(co2) OVER (make RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING) AS previous_mean_co2,
    avg(co2) OVER make AS running_mean_co2
FROM (
    SELECT marca, CAST(date_trunc('month', make_timestamp(epoch_us(arrived_at))) AS DATE) AS arrival_month,
        CAST(emissioni_co2_gkm AS DECIMAL(27, 9)) AS co2
    FROM valid_records
)
WINDOW make AS (PARTITION BY marca ORDER BY arrival_month)
