-- Review growth under each depth of discount against the same titles' growth without one.
WITH intervals AS (
    SELECT *, snapshot_date - lag(snapshot_date)
              OVER (PARTITION BY source, sku ORDER BY snapshot_date) AS elapsed
    FROM review_growth
), banded AS (
    SELECT source, sku, snapshot_date,
           CASE WHEN bool_or(offer_price::DECIMAL(30, 2) * 4 < list_price::DECIMAL(30, 2) * 3) THEN 'deep'
                WHEN bool_or(offer_price::DECIMAL(30, 2) * 10 < list_price::DECIMAL(30, 2) * 9) THEN 'medium'
                WHEN bool_or(offer_price < list_price) THEN 'light' ELSE 'plain' END AS band
    FROM priced_cards WHERE profile = 'marketplace' AND list_price > 0 AND offer_price > 0
    GROUP BY ALL
), totals AS (
    SELECT source, sku, band, sum(gained) AS g, sum(elapsed) AS d
    FROM intervals JOIN banded USING (source, sku, snapshot_date) WHERE gained >= 0 GROUP BY ALL
)
SELECT own_brand, cut.band, count(*) AS titles,
       sum(cut.g * plain.d / (plain.d + cut.d))
       / nullif(sum(plain.g * cut.d / (plain.d + cut.d)), 0) AS uplift
FROM totals AS cut JOIN totals AS plain USING (source, sku) LEFT JOIN tag_brand USING (sku)
WHERE plain.band = 'plain' AND cut.band <> 'plain'
GROUP BY ALL
