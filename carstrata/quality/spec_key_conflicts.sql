SELECT *, n_feed_rows * (n_spec_rows - 1) AS n_extra_rows
FROM (
    SELECT id, marca, modello, count(*) AS n_spec_rows,
        count(DISTINCT [potenza_cv, velocita_max_kmh, prezzo_base_eur]) AS n_variants,
        (SELECT count(*) FROM feed_records AS r WHERE r.id = s.id AND r.marca = s.marca AND r.modello = s.modello)
            AS n_feed_rows
    FROM vehicle_specs AS s WHERE id IS NOT NULL AND marca IS NOT NULL AND modello IS NOT NULL
    GROUP BY id, marca, modello HAVING count(*) > 1
)
