-- Last week's sheet as a typed, filtered snapshot.
WITH cells AS (
    SELECT profile, source, nullif(nullif(COLUMNS(* EXCLUDE (profile, source)), ''), 'nan')
    FROM previous_listings
), typed AS (
    SELECT profile, source, sku, quantity, keyword, relevance, own_brand, report_time,
           try_cast(regexp_extract(replace(COLUMNS('price'), ',', ''),
                                   '^[\t-\r\x85\pZ]*([0-9]+(\.[0-9]+)?)[\t-\r\x85\pZ]*$', 1)
                    AS DECIMAL(18, 2))
    FROM cells
    WHERE sku IS NOT NULL AND (profile = 'darkstore' OR relevance = 'relevant')
), timed AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(report_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                           THEN try_strptime(report_time, '%Y-%m-%d %H:%M:%S') END AS report_time)
    FROM typed
)
SELECT profile, source, keyword, sku,
       regexp_replace(coalesce(replace(sku, quantity, ''), sku),
                      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS basepack,
       quantity AS grammage, price AS list_price, price_if_discounted AS offer_price,
       own_brand, report_time
FROM timed
WHERE profile = 'grocer' AND price IS NOT NULL
UNION ALL
SELECT DISTINCT profile, source, keyword, sku, basepack, grammage,
       coalesce(original_price, current_price), current_price, own_brand, report_time
FROM timed
JOIN title_pack_sizes USING (sku)
WHERE profile <> 'grocer' AND current_price IS NOT NULL
