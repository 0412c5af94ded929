-- Pairs of a shop's keywords with titles in common.
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY source, keyword) AS titles
    FROM (SELECT DISTINCT source, keyword, sku FROM raw_listings WHERE sku <> '')
)
SELECT source, a.keyword AS keyword_a, b.keyword AS keyword_b, a.titles AS titles_a,
       b.titles AS titles_b, count(*) AS shared, shared / (titles_a + titles_b - shared) AS jaccard
FROM found AS a
JOIN found AS b USING (source, sku)
WHERE a.keyword < b.keyword
GROUP BY source, keyword_a, keyword_b, titles_a, titles_b
