SELECT file_path, line_no, id, potenza_cv, velocita_max_kmh, prezzo_base_eur, classe_potenza, false AS repaired
FROM silver WHERE has_specs
UNION ALL
SELECT file_path, line_no, id, potenza_cv, velocita_max_kmh, prezzo_base_eur,
    CASE WHEN potenza_cv <= 100 THEN 'Lenta' WHEN potenza_cv <= 200 THEN 'Media' ELSE 'Veloce' END AS classe_potenza,
    newest_specs.id IS NOT NULL
FROM (SELECT file_path, line_no, id, marca, modello FROM silver WHERE NOT has_specs)
LEFT JOIN newest_specs USING (id, marca, modello)
