WITH RECURSIVE keys AS (
    SELECT id, marca, modello FROM feed_records WHERE id IS NOT NULL
    UNION SELECT id, marca, modello FROM vehicle_specs WHERE id IS NOT NULL
), names AS (
    SELECT DISTINCT id, [lower(trim(marca, ' ')), lower(trim(modello, ' '))] AS name
    FROM keys WHERE trim(marca, ' ') <> '' AND trim(modello, ' ') <> ''
), reach AS (
    SELECT id, id AS relative FROM keys
    UNION
    SELECT reach.id, other.id
    FROM reach JOIN names AS own ON own.id = relative JOIN names AS other ON other.name = own.name
)
SELECT reach.id, min(relative) AS family_id, count(DISTINCT relative) AS n_ids, count(DISTINCT name) AS n_names
FROM reach LEFT JOIN names ON names.id = relative GROUP BY reach.id
