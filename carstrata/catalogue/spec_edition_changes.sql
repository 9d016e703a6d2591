SELECT coalesce(newer.published_at, older.replaced_at) AS published_at, id, marca, modello,
    CASE WHEN older.edition_no IS NULL THEN 'added' WHEN newer.edition_no IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    older.potenza_cv AS old_potenza_cv, newer.potenza_cv AS new_potenza_cv,
    older.velocita_max_kmh AS old_velocita_max_kmh, newer.velocita_max_kmh AS new_velocita_max_kmh,
    older.prezzo_base_eur AS old_prezzo_base_eur, newer.prezzo_base_eur AS new_prezzo_base_eur
FROM (SELECT *, edition_no + 1 AS compared_no FROM edition_keys WHERE replaced_at IS NOT NULL) AS older
FULL JOIN (SELECT *, edition_no AS compared_no FROM edition_keys WHERE edition_no > 1) AS newer
    USING (compared_no, id, marca, modello)
WHERE change_kind <> 'changed' OR old_potenza_cv IS DISTINCT FROM new_potenza_cv
    OR old_velocita_max_kmh IS DISTINCT FROM new_velocita_max_kmh
    OR old_prezzo_base_eur IS DISTINCT FROM new_prezzo_base_eur
