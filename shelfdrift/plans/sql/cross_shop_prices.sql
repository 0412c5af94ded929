-- The weekly price range of products that several shops sell.
SELECT week, product, pack, count(*) AS shops, min(price) AS lowest,
       median(price::DOUBLE) AS median_price, max(price) AS highest,
       first(source ORDER BY price, source) AS cheapest_source
FROM (SELECT week, lower(basepack) AS product, source, min(price) AS price,
             coalesce(regexp_replace(lower(grammage), '[\t-\r\x85\pZ]', '', 'g'), '') AS pack
      FROM product_prices
      GROUP BY ALL)
GROUP BY week, product, pack
HAVING shops >= 2
