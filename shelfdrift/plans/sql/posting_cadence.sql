-- How often each page posts.
WITH days AS (
    SELECT page_url, day, count(*) AS day_posts,
           day - lag(day) OVER (PARTITION BY page_url ORDER BY day) AS gap,
           (SELECT count(*) FROM ledger_posts AS other
            WHERE other.page_url = p.page_url AND other.day BETWEEN p.day AND p.day + 6) AS week_posts
    FROM ledger_posts AS p
    GROUP BY page_url, day
)
SELECT page_url, sum(day_posts)::BIGINT AS posts, count(*) AS active_days, min(day) AS first_date,
       max(day) AS last_date, median(gap) AS median_gap, max(gap)::INT AS longest_gap,
       max(week_posts) AS busiest_week
FROM days
GROUP BY page_url
