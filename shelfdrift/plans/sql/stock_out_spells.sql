-- Series of dates on which a grocer's product is out of stock.
WITH days AS (
    SELECT source, sku, quantity, snapshot_date,
           bool_and(regexp_full_match(lower(buy_option),
                                      '[\t-\r\x85\pZ]*out of stock[\t-\r\x85\pZ]*')) AS is_out
    FROM grocer_listings
    WHERE sku <> '' AND buy_option IS NOT NULL
    GROUP BY ALL
), ending AS (
    SELECT *, min(snapshot_date) FILTER (NOT is_out)
              OVER (PARTITION BY source, sku, quantity ORDER BY snapshot_date DESC) AS back_on
    FROM days
)
SELECT source, sku, quantity, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS runs, back_on
FROM ending
WHERE is_out
GROUP BY ALL
