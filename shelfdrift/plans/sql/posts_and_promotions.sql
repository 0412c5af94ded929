-- Each competitor's weekly posts beside its listings and offers.
WITH owners AS (
    SELECT page_url, lower(regexp_extract(min(page), '[^\t-\r\x85\pZ]+')) AS competitor
    FROM merge_ledger
    WHERE regexp_matches(page, '[^\t-\r\x85\pZ]')
    GROUP BY page_url
), activity AS (
    SELECT competitor, date_trunc('week', min(post_date_refined))::DATE AS week, NULL AS discounted
    FROM merge_ledger JOIN owners USING (page_url)
    GROUP BY competitor, page_url, post_url
    UNION ALL
    SELECT lower(regexp_extract(basepack, '[^\t-\r\x85\pZ]+')), week, on_offer FROM product_prices
)
SELECT competitor, week, count(*) - count(discounted) AS posts, count(discounted) AS listings,
       count(*) FILTER (discounted) AS on_offer
FROM activity
SEMI JOIN owners USING (competitor)
WHERE week IS NOT NULL
GROUP BY ALL
