-- Stretches of consecutive runs with equal prices.
WITH stretches AS (
    SELECT source, basepack, grammage, price, list_price, stretch, count(*) AS runs,
           min(snapshot_date) AS valid_from, max(run_no) + 1 AS run_no
    FROM (SELECT *, run_no - row_number() OVER (
                        PARTITION BY source, basepack, grammage, price, list_price
                        ORDER BY run_no) AS stretch
          FROM product_prices)
    GROUP BY ALL
)
SELECT source, basepack, grammage, valid_from, snapshot_date AS valid_to, price, list_price, runs
FROM stretches
LEFT JOIN priced_runs USING (source, run_no)
