-- A title is relevant if it holds the keyword's characters in order.
SELECT keyword, sku,
       CASE WHEN regexp_matches(lower(sku), '(?s)' || coalesce(array_to_string(
                [regexp_escape(letter) FOR letter IN regexp_extract_all(keyword, '[^ ]')], '.*'), ''))
            THEN 'relevant' ELSE 'irrelevant' END AS relevance
FROM (SELECT DISTINCT keyword, sku FROM raw_listings WHERE sku IS NOT NULL)
