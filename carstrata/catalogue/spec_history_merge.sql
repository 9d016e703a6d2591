SELECT id, marca, modello, min(published_at) AS valid_from, last(replaced_at ORDER BY edition_no) AS valid_to,
    potenza_cv, velocita_max_kmh, prezzo_base_eur, bool_or(replaced_at IS NULL) AS is_current
FROM (
    SELECT *, edition_no - row_number() OVER (
        PARTITION BY id, marca, modello, potenza_cv, velocita_max_kmh, prezzo_base_eur ORDER BY edition_no) AS run
    FROM edition_keys
)
GROUP BY id, marca, modello, potenza_cv, velocita_max_kmh, prezzo_base_eur, run
