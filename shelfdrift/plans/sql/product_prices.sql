-- One price per product, shop and run.
WITH paid AS (
    SELECT *, coalesce(offer_price, list_price) AS price FROM build_snapshots
    WHERE price > 0 AND list_price > 0
)
SELECT DISTINCT ON (source, snapshot_date, basepack, grammage)
       source, snapshot_date, basepack, grammage,
       (dense_rank() OVER (PARTITION BY source ORDER BY snapshot_date))::INT AS run_no,
       date_trunc('week', snapshot_date)::DATE AS week, price, list_price,
       price < list_price AS on_offer,
       count(own_brand) OVER (PARTITION BY source, snapshot_date, basepack, grammage) > 0 AS is_own
FROM paid
ORDER BY price, list_price
