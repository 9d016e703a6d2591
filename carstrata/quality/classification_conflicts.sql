SELECT marca, conflict_kind, count(*) AS n_rows, count(DISTINCT id) AS n_vehicles
FROM (
    SELECT id, marca, unnest([
        if(tipo_di_alimentazione = 'Elettrico' AND emissioni_co2_gkm > 0, 'electric_with_co2', NULL),
        if(tipo_di_alimentazione <> 'Elettrico' AND zero_emissioni, 'zero_co2_not_electric', NULL),
        if(tipo_di_alimentazione = 'Termico' AND regexp_matches(motorizzazione, '(?i)hybrid'), 'hybrid_missed', NULL),
        if(potenza_cv IS NULL, 'fast_without_power', NULL)]) AS conflict_kind
    FROM silver
)
WHERE conflict_kind IS NOT NULL GROUP BY marca, conflict_kind
