WITH catalogues AS (
    SELECT 'old' AS side, * FROM vehicle_specs UNION ALL BY NAME SELECT 'new' AS side, * FROM newest_specs
),
classes AS (
    SELECT side, id, marca, modello, max(potenza_cv) AS power,
        CASE WHEN power <= 100 THEN 'Lenta' WHEN power <= 200 THEN 'Media' ELSE 'Veloce' END AS class
    FROM catalogues GROUP BY ALL
)
SELECT coalesce(old_class, 'unlisted') AS old_class, coalesce(new_class, 'unlisted') AS new_class,
    count(*) AS n_records, count(DISTINCT id) AS n_vehicles
FROM valid_records
LEFT JOIN (SELECT id, marca, modello, class AS old_class FROM classes WHERE side = 'old') USING (id, marca, modello)
LEFT JOIN (SELECT id, marca, modello, class AS new_class FROM classes WHERE side = 'new') USING (id, marca, modello)
GROUP BY 1, 2
