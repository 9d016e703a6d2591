SELECT CAST(date_trunc('month', make_timestamp(epoch_us(arrived_at))) AS DATE) AS arrival_month, waiting_hours,
    count(*) FILTER (epoch_us(arrived_at) - epoch_us(sent_at) > waiting_hours * 3600000000) AS n_too_late,
    count(*) AS n_records, n_too_late / n_records AS late_share
FROM (SELECT *, unnest([1, 24, 168, 720, 2160]) AS waiting_hours FROM valid_records WHERE sent_at IS NOT NULL)
GROUP BY arrival_month, waiting_hours
