-- Stretches of a marketplace's cards with no gap above ten minutes.
WITH times AS (
    SELECT *, report_time - lag(report_time) OVER (PARTITION BY source ORDER BY report_time) AS gap
    FROM (SELECT DISTINCT source, report_time FROM marketplace_listings)
), sessions AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE)
              OVER (PARTITION BY source ORDER BY report_time) AS session
    FROM times
)
SELECT source, min(report_time) AS started, max(report_time) AS ended,
       count(DISTINCT capture_id) AS pages, count(DISTINCT (capture_id, pos_in_pg)) AS cards,
       (epoch_us(ended) - epoch_us(started)) / 60000000 AS elapsed_minutes
FROM marketplace_listings
JOIN sessions USING (source, report_time)
GROUP BY source, session
