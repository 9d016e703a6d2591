SELECT file_path, line_no, key AS column_name, text AS raw_value
FROM feed_values
WHERE text IS NOT NULL AND (key = 'id' AND whole IS NULL OR number IS NULL AND key IN (
    'consumo_misto_wltp_l100km', 'consumo_elettrico_kwh100km', 'autonomia_elettrica_km',
    'emissioni_co2_gkm', 'accelerazione_0_100_s', 'autonomia_km'))
