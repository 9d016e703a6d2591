SELECT id, sent_at, n_versions, n_records, new.arrived_at AS corrected_at,
    concat_ws(',',
        if(old.marca IS DISTINCT FROM new.marca, 'marca', NULL),
        if(old.modello IS DISTINCT FROM new.modello, 'modello', NULL),
        if(old.motorizzazione IS DISTINCT FROM new.motorizzazione, 'motorizzazione', NULL),
        if(old.consumo_misto_wltp_l100km IS DISTINCT FROM new.consumo_misto_wltp_l100km,
            'consumo_misto_wltp_l100km', NULL),
        if(old.consumo_elettrico_kwh100km IS DISTINCT FROM new.consumo_elettrico_kwh100km,
            'consumo_elettrico_kwh100km', NULL),
        if(old.autonomia_elettrica_km IS DISTINCT FROM new.autonomia_elettrica_km, 'autonomia_elettrica_km', NULL),
        if(old.emissioni_co2_gkm IS DISTINCT FROM new.emissioni_co2_gkm, 'emissioni_co2_gkm', NULL),
        if(old.accelerazione_0_100_s IS DISTINCT FROM new.accelerazione_0_100_s, 'accelerazione_0_100_s', NULL),
        if(old.autonomia_km IS DISTINCT FROM new.autonomia_km, 'autonomia_km', NULL)
    ) AS changed_columns
FROM (
    SELECT id, sent_at, count(*) AS n_versions, CAST(sum(n_copies) AS BIGINT) AS n_records,
        first(v ORDER BY arrived_at, file_path, line_no) AS old, last(v ORDER BY arrived_at, file_path, line_no) AS new
    FROM report_versions AS v WHERE sent_at IS NOT NULL GROUP BY id, sent_at HAVING n_versions > 1
)
