-- The pack size and product name of every title in the listings and in last week's sheet.
WITH families(rank, units) AS (VALUES
    (1, 'grams|gram|gm|kg|k.g|g|oz'),
    (2, 'liters|litres|litre|liter|ltr.|ltr|l|ml'),
    (3, 'pieces|piece|pcs|pc|ps|pics|pic|pes'),
    (4, 'packs|pack|pair|ply|boxes|box|sachets|sachet|ton|inches|inch|sets|set|sheets|sheet|rolls|roll')
), found AS (
    SELECT sku, rank, regexp_extract(regexp_replace(sku, 'get', '', 'gi'),
                                     '(?i)[\p{Nd}.+±]+[\t-\r\x85\pZ]*(' || units || ')') AS token
    FROM (SELECT sku FROM raw_listings UNION SELECT sku FROM previous_listings), families
    WHERE sku IS NOT NULL
    ORDER BY rank
)
SELECT sku, coalesce(arg_min(token, rank) FILTER (token <> ''), 'not found') AS grammage,
       regexp_replace(regexp_replace(replace(sku, grammage, ''), ' +', ' ', 'g'),
                      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS basepack
FROM found
GROUP BY sku
