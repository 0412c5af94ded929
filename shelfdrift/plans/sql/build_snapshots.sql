-- The usable listings, typed and split; only grocers keep repeats.
WITH kept AS (
    SELECT profile, source, snapshot_date, keyword, sku,
           CASE WHEN profile = 'grocer'
                THEN regexp_replace(sku, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
                ELSE sizes.basepack END AS basepack,
           CASE WHEN profile = 'grocer' THEN quantity ELSE sizes.grammage END AS grammage,
           list_price, offer_price, own_brand, report_time
    FROM accumulate_listings
    JOIN parse_prices USING (profile, capture_id, pos_in_pg)
    JOIN keyword_relevance USING (keyword, sku)
    JOIN tag_brand USING (sku)
    JOIN title_pack_sizes AS sizes USING (sku)
    WHERE CASE WHEN profile = 'grocer' THEN list_price ELSE offer_price END IS NOT NULL
      AND (profile = 'darkstore' OR relevance = 'relevant')
)
SELECT * FROM kept WHERE profile = 'grocer'
UNION ALL SELECT DISTINCT * FROM kept WHERE profile <> 'grocer'
