-- Each week's twenty most used hashtags.
WITH uses AS (
    SELECT week, lower(tag) AS hashtag, count(DISTINCT (page_url, post_url)) AS posts,
           count(DISTINCT page_url) AS pages
    FROM (SELECT *, unnest(regexp_extract_all(texts, '#[\pL\pM\p{Nd}_]+')) AS tag FROM ledger_posts)
    GROUP BY ALL
)
SELECT week, hashtag, (row_number() OVER (PARTITION BY week ORDER BY posts DESC, hashtag))::INT AS place,
       posts, pages, coalesce(earlier, 0) AS posts_before
FROM uses
LEFT JOIN (SELECT week + 7 AS week, hashtag, posts AS earlier FROM uses) USING (week, hashtag)
QUALIFY place <= 20
