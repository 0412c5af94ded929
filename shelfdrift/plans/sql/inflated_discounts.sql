-- Discounts from a price above everything charged in the thirty days before.
WITH cards AS (
    SELECT capture_id, pos_in_pg, source, snapshot_date, sku, list_price, offer_price
    FROM priced_cards
    WHERE profile = 'marketplace' AND sku <> '' AND offer_price > 0
), compared AS (
    SELECT card.*, min(past.offer_price) AS lowest_before, max(past.offer_price) AS highest_before
    FROM cards AS card
    JOIN cards AS past USING (source, sku)
    WHERE card.snapshot_date - past.snapshot_date BETWEEN 1 AND 30
    GROUP BY ALL
    HAVING bool_or(past.list_price = past.offer_price)
)
SELECT *, (list_price - offer_price)::DOUBLE / list_price::DOUBLE AS claimed_depth,
       (lowest_before - offer_price)::DOUBLE / lowest_before::DOUBLE AS real_depth
FROM compared
WHERE list_price > offer_price AND list_price > highest_before
