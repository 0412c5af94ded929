-- Own brands' median unit price against competitors'.
SELECT week, keyword, unit,
       count(*) FILTER (is_own) AS own_products, count(*) FILTER (NOT is_own) AS other_products,
       median(unit_price) FILTER (is_own) AS own_median,
       median(unit_price) FILTER (NOT is_own) AS other_median,
       100 * own_median / other_median AS price_index
FROM unit_prices
JOIN product_prices USING (source, snapshot_date, basepack, grammage)
JOIN product_keywords USING (source, snapshot_date, basepack, grammage)
GROUP BY week, keyword, unit
