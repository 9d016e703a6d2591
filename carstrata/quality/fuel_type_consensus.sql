SELECT id,
    first(fuel ORDER BY n DESC, list_position(['Elettrico', 'PHEV', 'Ibrido', 'Termico'], fuel)) AS usual_type,
    CAST(sum(n) AS BIGINT) AS n_records, n_records - max(n) AS n_dissenting
FROM (SELECT id, tipo_di_alimentazione AS fuel, count(*) AS n FROM valid_records GROUP BY ALL)
GROUP BY id HAVING count(*) > 1
