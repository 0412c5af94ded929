-- Darkstore titles whose lowest price differs from that of the date before.
SELECT source, sku, snapshot_date, lag(snapshot_date) OVER title AS previous_date,
       lag(min(offer_price)) OVER title AS old_price, min(offer_price) AS new_price
FROM priced_cards
WHERE profile = 'darkstore' AND sku <> '' AND offer_price IS NOT NULL
GROUP BY source, sku, snapshot_date
WINDOW title AS (PARTITION BY source, sku ORDER BY snapshot_date)
QUALIFY old_price <> new_price
