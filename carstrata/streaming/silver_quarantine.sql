SELECT file_path, line_no, id, marca, modello, motorizzazione, consumo_misto_wltp_l100km, consumo_elettrico_kwh100km,
    autonomia_elettrica_km, emissioni_co2_gkm, accelerazione_0_100_s, autonomia_km,
    concat_ws(',', if(id IS NULL, 'id_valido', NULL), if(marca IS NULL, 'marca valida', NULL)) AS failed_rules
FROM feed_records WHERE id IS NULL OR marca IS NULL
