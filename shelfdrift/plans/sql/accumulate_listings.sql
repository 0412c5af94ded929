-- The raw listings of all profiles under one schema, with null for every missing value.
SELECT profile, capture_id, source, snapshot_date, keyword, coalesce(pg_no, 1) AS pg_no, pos_in_pg,
       nullif(nullif(COLUMNS(['sku', 'quantity', 'price', 'price_if_discounted', 'buy_option',
                              'current_price', 'original_price', 'offer', 'rating', 'reviews']),
                     ''), 'nan'),
       in_mall, in_mart, report_time
FROM raw_listings
