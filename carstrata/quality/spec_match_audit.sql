SELECT marca, outcome, count(*) AS n_records, count(DISTINCT id) AS n_vehicles
FROM (
    SELECT id, marca, CASE
        WHEN EXISTS (FROM vehicle_specs AS s WHERE s.id = r.id AND s.marca = r.marca AND s.modello = r.modello)
            THEN 'matched'
        WHEN NOT EXISTS (FROM vehicle_specs AS s WHERE s.id = r.id) THEN 'unknown_id'
        WHEN modello IS NULL THEN 'no_model'
        WHEN EXISTS (FROM vehicle_specs AS s WHERE s.id = r.id AND lower(trim(s.marca, ' ')) = lower(trim(r.marca, ' '))
            AND lower(trim(s.modello, ' ')) = lower(trim(r.modello, ' '))) THEN 'spelling'
        ELSE 'other_name' END AS outcome
    FROM valid_records AS r
)
GROUP BY marca, outcome
