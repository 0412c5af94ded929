-- Unusable cards per run, and jumps in their share.
WITH cards AS (
    SELECT *, coalesce(sku, '') IN ('', 'nan') AS untitled,
           CASE WHEN profile = 'grocer' THEN list_price ELSE offer_price END IS NULL AS unpriced
    FROM priced_cards
), runs AS (
    SELECT profile, source, snapshot_date, count(*) AS cards, count(*) FILTER (untitled) AS no_title,
           count(*) FILTER (unpriced) AS no_price, count(*) FILTER (untitled OR unpriced) AS unusable
    FROM cards
    GROUP BY ALL
)
SELECT *, lag(unusable / cards) OVER shop AS previous_share,
       coalesce(5 * (unusable * lag(cards) OVER shop - cards * lag(unusable) OVER shop)
                    > cards * lag(cards) OVER shop, false) AS alert
FROM runs
WINDOW shop AS (PARTITION BY profile, source ORDER BY snapshot_date)
