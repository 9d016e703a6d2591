SELECT group_value AS tipo_di_alimentazione, n_veicoli, potenza_media_cv, media_0_100_s, media_prezzo_eur,
    media_consumo_misto, media_consumo_elettrico, media_co2_gkm
FROM golds WHERE gold_table = 'gold_per_alimentazione'
