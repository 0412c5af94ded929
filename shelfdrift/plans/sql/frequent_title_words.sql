-- Words on at least two percent of a week's marketplace cards.
WITH cards AS (
    SELECT week, sku, count(*) OVER (PARTITION BY week) AS week_cards
    FROM priced_cards
    WHERE profile = 'marketplace' AND sku IS NOT NULL
)
SELECT week, word, week_cards, count(*) AS cards
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(sku), '[^\t-\r\x85\pZ]+'))) AS word
      FROM cards)
GROUP BY ALL
HAVING 50 * count(*) >= week_cards
