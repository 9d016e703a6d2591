SELECT file_path, line_no, arrived_at, line_text,
    count(*) FILTER (is_broken) OVER (PARTITION BY file_path) AS n_broken_in_file,
    count(*) OVER (PARTITION BY file_path) AS n_records_in_file
FROM feed_nonblank QUALIFY is_broken
