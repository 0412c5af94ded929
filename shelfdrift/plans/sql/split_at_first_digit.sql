-- Marketplace titles cut before their first digit.
SELECT DISTINCT sku, regexp_extract(sku, '^\P{Nd}*') AS basepack,
       CASE WHEN basepack = '' THEN '' ELSE split_part(sku, basepack, 2) END AS grammage
FROM marketplace_listings
WHERE sku IS NOT NULL
