-- Own brands' share of each search result.
WITH cards AS (
    SELECT *, row_number() OVER (PARTITION BY source, snapshot_date, keyword
                                 ORDER BY pg_no, capture_id, pos_in_pg, profile) AS place,
           relevance IS NOT DISTINCT FROM 'relevant' AS is_relevant,
           is_relevant AND own_brand IS NOT NULL AS is_own
    FROM (SELECT DISTINCT * FROM accumulate_listings)
    LEFT JOIN keyword_relevance USING (keyword, sku)
    LEFT JOIN tag_brand USING (sku)
)
SELECT source, snapshot_date, keyword, count(*) AS cards, count(*) FILTER (is_relevant) AS relevant,
       count(*) FILTER (is_own) AS own, count(*) FILTER (is_own AND place <= 10) AS own_top10,
       own / nullif(relevant, 0) AS own_share,
       sum(is_own::INT / place) / nullif(sum(is_relevant::INT / place), 0) AS weighted_share
FROM cards
GROUP BY source, snapshot_date, keyword
