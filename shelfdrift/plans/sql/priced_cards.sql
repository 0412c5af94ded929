-- Each card once, as stored, with its prices and week.
SELECT DISTINCT *, date_trunc('week', snapshot_date)::DATE AS week
FROM raw_listings
JOIN parse_prices USING (profile, capture_id, pos_in_pg)
