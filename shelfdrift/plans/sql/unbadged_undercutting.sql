-- Cards without the mall badge priced below three quarters of the badged median.
WITH cards AS (
    SELECT * FROM priced_cards
    JOIN title_pack_sizes USING (sku)
    JOIN tag_brand USING (sku)
    WHERE profile = 'marketplace' AND offer_price > 0 AND grammage <> 'not found'
), badged AS (
    SELECT basepack, grammage, week, median(offer_price::DECIMAL(30, 3)) AS middle
    FROM cards WHERE in_mall = 1 GROUP BY ALL
)
SELECT capture_id, pos_in_pg, source, snapshot_date, basepack, grammage, own_brand, offer_price,
       middle::DOUBLE AS mall_price
FROM cards
JOIN badged USING (basepack, grammage, week)
WHERE in_mall = 0 AND offer_price < 0.75 * middle
