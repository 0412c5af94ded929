-- Each week's twenty largest relative rises and cuts of list price.
WITH moves AS (
    SELECT *, CASE WHEN list_price > old_list_price THEN 'rise' ELSE 'cut' END AS direction,
           (list_price::DECIMAL(38, 2) * 100)::HUGEINT AS new_cents,
           (old_list_price::DECIMAL(38, 2) * 100)::HUGEINT AS old_cents
    FROM consecutive_prices
    WHERE list_price <> old_list_price
)
SELECT week, is_own, direction,
       (row_number() OVER (
            PARTITION BY week, is_own, direction
            ORDER BY abs(new_cents - old_cents) * 100000000000000000000 // old_cents DESC,
                     source, basepack, grammage NULLS FIRST, snapshot_date))::INT AS place,
       source, snapshot_date, basepack, grammage, old_list_price AS old_price,
       list_price AS new_price, (new_cents - old_cents) / old_cents AS relative_change
FROM moves
QUALIFY place <= 20
