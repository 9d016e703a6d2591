SELECT tipo_di_alimentazione, marca, classe_potenza, count(*) AS n_veicoli,
    avg(potenza_cv) AS potenza_media_cv, avg(accelerazione_0_100_s) AS media_0_100_s,
    avg(velocita_max_kmh) AS media_velocita_max, avg(prezzo_base_eur) AS media_prezzo_eur
FROM silver GROUP BY CUBE (tipo_di_alimentazione, marca, classe_potenza) HAVING count(*) > 0
