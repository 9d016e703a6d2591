WITH vehicles AS (
    SELECT id, is_zero, price, [ln(power), ln(speed), ln(price)] AS point
    FROM (
        SELECT id, max(potenza_cv) AS power, max(velocita_max_kmh) AS speed, max(prezzo_base_eur) AS price
        FROM vehicle_specs GROUP BY id HAVING power > 0 AND speed > 0 AND price > 0
    ) JOIN (
        SELECT id, 2 * count_if(zero_emissioni) > count(*) AS is_zero
        FROM valid_records WHERE emissioni_co2_gkm IS NOT NULL GROUP BY id
    ) USING (id)
),
nearest AS (
    SELECT emitting.id, clean.id AS alternative_id, list_distance(emitting.point, clean.point) AS log_distance,
        clean.price - emitting.price AS price_gap_eur
    FROM (FROM vehicles WHERE NOT is_zero) AS emitting LEFT JOIN (FROM vehicles WHERE is_zero) AS clean ON true
    QUALIFY coalesce(log_distance <= min(log_distance) OVER (PARTITION BY emitting.id) + 1e-9, true)
)
SELECT * FROM nearest QUALIFY row_number() OVER (PARTITION BY id ORDER BY alternative_id) = 1
