-- Grocer discounts in two-week windows that start every Monday.
WITH cards AS (
    SELECT *, date_trunc('week', report_time)::DATE - unnest([0, 7]) AS window_start
    FROM priced_cards
    LEFT JOIN tag_brand USING (sku)
    WHERE profile = 'grocer' AND list_price > 0
)
SELECT window_start, keyword, own_brand IS NOT NULL AS is_own, count(*) AS cards,
       count(*) FILTER (offer_price < list_price) AS discounted,
       avg((list_price - offer_price)::DOUBLE / list_price::DOUBLE)
           FILTER (offer_price < list_price) AS mean_depth
FROM cards
GROUP BY ALL
