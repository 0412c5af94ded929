-- List prices more than three times off their title's median in the shop.
WITH cards AS (
    SELECT *, count(*) OVER title AS size, median(list_price::DECIMAL(30, 3)) OVER title AS middle
    FROM priced_cards
    WHERE sku NOT IN ('', 'nan') AND list_price IS NOT NULL
    WINDOW title AS (PARTITION BY source, sku, nullif(nullif(quantity, ''), 'nan'))
)
SELECT profile, capture_id, pos_in_pg, source, snapshot_date, sku, list_price,
       middle::DOUBLE AS usual_price
FROM cards
WHERE size >= 3 AND (list_price > 3 * middle OR 3 * list_price::DECIMAL(30, 2) < middle)
