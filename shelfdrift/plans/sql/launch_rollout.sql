-- How each launched product spreads across shops.
WITH launches AS (
    SELECT *, min(week) OVER product AS launch_week,
           min({'day': snapshot_date, 'shop': source}) OVER product AS earliest,
           min(week) OVER (PARTITION BY basepack, grammage, source) AS shop_week
    FROM product_prices
    WINDOW product AS (PARTITION BY basepack, grammage)
    QUALIFY min(run_no) OVER product > 2 AND count(DISTINCT source) OVER product >= 2
), weeks AS (
    SELECT basepack, grammage, week, launch_week, earliest.shop AS first_source,
           count(DISTINCT source) AS shops,
           count(DISTINCT source) FILTER (week = shop_week) AS new_shops
    FROM launches
    GROUP BY ALL
)
SELECT *, (sum(new_shops) OVER (PARTITION BY basepack, grammage ORDER BY week))::BIGINT AS shops_so_far
FROM weeks
