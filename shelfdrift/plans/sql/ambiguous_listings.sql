-- Products with several list prices in one search.
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY source, snapshot_date, keyword, basepack, grammage)
              - count(*) OVER (PARTITION BY source, snapshot_date, keyword, basepack, grammage,
                                            list_price) AS priced_otherwise
    FROM build_snapshots
)
SELECT source, snapshot_date, keyword, basepack, grammage, count(*) AS listings,
       count(DISTINCT list_price) AS prices, min(list_price) AS lowest, max(list_price) AS highest,
       sum(priced_otherwise)::BIGINT AS phantom_pairs
FROM listed
WHERE priced_otherwise > 0
GROUP BY ALL
