-- Each own brand's best rank against the search before.
WITH best AS (
    SELECT p.source, p.keyword, p.snapshot_date, own_brand, min(position) AS position
    FROM position_across_pages AS p
    JOIN marketplace_listings USING (capture_id, pos_in_pg)
    JOIN tag_brand USING (sku)
    WHERE own_brand IS NOT NULL
    GROUP BY ALL
), searches AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY source, keyword ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT source, keyword, snapshot_date FROM marketplace_listings)
    QUALIFY earlier IS NOT NULL
), old AS (
    SELECT source, keyword, searches.snapshot_date, own_brand, position AS previous_position
    FROM best JOIN searches USING (source, keyword)
    WHERE best.snapshot_date = earlier
)
SELECT source, keyword, snapshot_date, own_brand, position AS best_position, previous_position,
       previous_position - position AS places_gained
FROM (SELECT * FROM best SEMI JOIN searches USING (source, keyword, snapshot_date))
FULL JOIN old USING (source, keyword, snapshot_date, own_brand)
