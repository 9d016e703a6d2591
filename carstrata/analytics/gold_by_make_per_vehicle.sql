SELECT marca, count(*) AS n_vehicles, CAST(sum(n) AS BIGINT) AS n_rows, avg(power) AS potenza_media_cv,
    avg(acceleration) AS media_0_100_s, avg(speed) AS media_velocita_max, avg(price) AS media_prezzo_eur
FROM (
    SELECT marca, count(*) AS n, avg(potenza_cv) AS power, avg(accelerazione_0_100_s) AS acceleration,
        avg(velocita_max_kmh) AS speed, avg(prezzo_base_eur) AS price
    FROM silver GROUP BY marca, id
)
GROUP BY marca
