WITH files AS (
    SELECT CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_day, file_path,
        count(*) FILTER (trim(line_text, ' ') <> '') AS records, sum(strlen(line_text)) AS bytes
    FROM feed_lines GROUP BY ALL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(arrival_day), max(arrival_day), INTERVAL 1 DAY)) AS DATE) AS arrival_day
    FROM files
)
SELECT arrival_day, count(file_path) AS n_files, CAST(coalesce(sum(records), 0) AS BIGINT) AS n_records,
    CAST(coalesce(sum(bytes), 0) AS BIGINT) AS n_bytes, coalesce(max(records), 0) AS max_file_records
FROM calendar LEFT JOIN files USING (arrival_day) GROUP BY arrival_day
