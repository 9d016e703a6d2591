SELECT *, (SELECT count(*) FROM feed_records AS r WHERE r.id = s.id) AS n_records_same_id
FROM vehicle_specs AS s
WHERE NOT EXISTS (FROM feed_records AS r WHERE r.id = s.id AND r.marca = s.marca AND r.modello = s.modello)
