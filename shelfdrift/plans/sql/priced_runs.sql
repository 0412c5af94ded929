-- The numbered runs of each shop that have a product price.
SELECT DISTINCT source, run_no, snapshot_date, max(run_no) OVER (PARTITION BY source) AS last_run
FROM product_prices
