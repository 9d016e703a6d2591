SELECT id, marca, modello, motorizzazione, consumo_misto_wltp_l100km, consumo_elettrico_kwh100km,
    autonomia_elettrica_km, emissioni_co2_gkm, accelerazione_0_100_s, autonomia_km,
    rank() OVER (ORDER BY id NULLS FIRST) AS id_rank, count(*) OVER () AS total_rows
FROM feed_records
