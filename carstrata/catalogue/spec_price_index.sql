WITH prices AS (
    SELECT marca, published_at,
        if(old.prezzo_base_eur > 0 AND new.prezzo_base_eur > 0, new.prezzo_base_eur / old.prezzo_base_eur, NULL)
            AS ratio
    FROM (SELECT * FROM edition_keys WHERE edition_no > 1) AS new
    FULL JOIN (SELECT * REPLACE (replaced_at AS published_at) FROM edition_keys WHERE replaced_at IS NOT NULL) AS old
        USING (published_at, id, marca, modello)
), steps AS (
    SELECT marca, published_at, count(ratio) AS n_matched, count(*) FILTER (ratio > 1) AS n_raised,
        count(*) FILTER (ratio < 1) AS n_cut, geomean(ratio) AS price_ratio
    FROM prices GROUP BY marca, published_at
)
SELECT *, 100 * product(coalesce(price_ratio, 1)) OVER (PARTITION BY marca ORDER BY published_at) AS price_index
FROM steps
