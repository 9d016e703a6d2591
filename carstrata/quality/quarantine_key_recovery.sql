SELECT file_path, line_no, coalesce(id, if(len(ids) = 1, ids[1], NULL)) AS id,
    coalesce(marca, if(len(makes) = 1, makes[1], NULL)) AS marca, modello,
    CASE coalesce(len(ids), len(makes), 0) WHEN 0 THEN 'no_candidate' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END
        AS outcome
FROM (
    SELECT *,
        (SELECT list(DISTINCT s.id) FROM vehicle_specs AS s
            WHERE r.id IS NULL AND s.id IS NOT NULL AND s.marca = r.marca AND s.modello = r.modello) AS ids,
        (SELECT list(DISTINCT s.marca) FROM vehicle_specs AS s
            WHERE r.marca IS NULL AND s.marca IS NOT NULL AND s.id = r.id) AS makes
    FROM feed_records AS r WHERE id IS NULL OR marca IS NULL
)
