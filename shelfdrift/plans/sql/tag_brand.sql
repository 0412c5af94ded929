-- Each title's matching dictionary entry with the highest priority.
WITH entries AS (
    SELECT *, regexp_extract_all(lower(brand), '[^\t-\r\x85\pZ]+') AS words FROM brands
)
SELECT sku, arg_max(brand, priority) AS own_brand
FROM (SELECT DISTINCT sku FROM raw_listings WHERE sku IS NOT NULL)
LEFT JOIN entries
       ON contains(lower(sku), words[1] || ' ') AND contains(lower(sku), coalesce(words[2], ''))
GROUP BY sku
