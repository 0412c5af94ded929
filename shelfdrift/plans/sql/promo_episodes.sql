-- Stretches of consecutive runs with an offer.
WITH numbered AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY source, basepack, grammage
                                          ORDER BY run_no) AS stretch
    FROM product_prices
    JOIN priced_runs USING (source, run_no, snapshot_date)
    WHERE on_offer
), episodes AS (
    SELECT source, basepack, grammage, min(snapshot_date) AS first_date,
           max(snapshot_date) AS last_date, count(*) AS runs, min(price) AS lowest_price,
           max((list_price - price)::DOUBLE / list_price::DOUBLE) AS max_depth,
           bool_or(run_no = last_run) AS ongoing
    FROM numbered
    GROUP BY source, basepack, grammage, stretch
)
SELECT * EXCLUDE (ongoing),
       (SELECT arg_max(price, snapshot_date) FROM product_prices AS p
        WHERE p.source = e.source AND p.basepack = e.basepack
          AND p.grammage IS NOT DISTINCT FROM e.grammage
          AND p.snapshot_date < e.first_date AND NOT on_offer) AS price_before,
       ongoing
FROM episodes AS e
