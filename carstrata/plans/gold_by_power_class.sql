SELECT group_value AS classe_potenza, n_veicoli, potenza_media_cv, media_0_100_s, media_velocita_max, media_prezzo_eur
FROM golds WHERE gold_table = 'gold_per_classe_potenza'
