SELECT file_path, line_no, line_text, CAST(n_fields AS INTEGER) AS n_fields,
    CAST(count(text) FILTER (column_no = 1 AND whole IS NULL OR column_no > 3 AND number IS NULL) AS INTEGER)
        AS n_bad_numbers,
    bool_or(column_no = 1 AND whole IS NULL OR column_no <= 3 AND text IS NULL) AS key_incomplete
FROM spec_values GROUP BY file_path, line_no, line_text, spec_values.n_fields
HAVING n_fields <> 6 OR n_bad_numbers > 0 OR key_incomplete
