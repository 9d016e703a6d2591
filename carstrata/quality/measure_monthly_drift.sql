WITH figures AS (
    SELECT tipo_di_alimentazione, measure_name, figure,
        CAST(date_trunc('month', make_timestamp(epoch_us(arrived_at))) AS DATE) AS arrival_month
    FROM valid_records UNPIVOT (figure FOR measure_name IN (consumo_misto_wltp_l100km, consumo_elettrico_kwh100km,
        autonomia_elettrica_km, emissioni_co2_gkm, accelerazione_0_100_s, autonomia_km))
),
binned AS (
    SELECT *, 10 * (rank() OVER (measure ORDER BY figure) - 1) // count(*) OVER measure AS bin_no
    FROM figures WINDOW measure AS (PARTITION BY tipo_di_alimentazione, measure_name)
),
bins AS (
    SELECT tipo_di_alimentazione, measure_name, bin_no,
        count(*) / sum(count(*)) OVER (PARTITION BY tipo_di_alimentazione, measure_name) AS usual
    FROM binned GROUP BY tipo_di_alimentazione, measure_name, bin_no
),
months AS (SELECT tipo_di_alimentazione, measure_name, arrival_month, count(*) AS n_values FROM binned GROUP BY ALL),
cells AS (SELECT tipo_di_alimentazione, measure_name, arrival_month, bin_no, count(*) AS n FROM binned GROUP BY ALL),
shares AS (
    SELECT *, (coalesce(n, 0) + usual) / (n_values + 1) AS share
    FROM months NATURAL JOIN bins NATURAL LEFT JOIN cells
)
SELECT tipo_di_alimentazione, measure_name, arrival_month, n_values,
    sum((share - usual) * ln(share / usual)) AS stability_index
FROM shares GROUP BY ALL
