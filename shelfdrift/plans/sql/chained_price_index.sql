-- Each shop's chained geometric index of list prices.
SELECT *, 100 * product(link) OVER (PARTITION BY source ORDER BY snapshot_date) AS price_index
FROM (SELECT source, snapshot_date, count(old_list_price) AS matched,
             coalesce(geomean(list_price::DOUBLE / old_list_price::DOUBLE), 1) AS link
      FROM consecutive_prices
      GROUP BY source, snapshot_date)
