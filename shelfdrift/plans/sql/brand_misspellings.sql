-- Words of untagged titles within one edit of a one-word brand. The edit is spelled out, since
-- the built-in distance counts bytes and not code points.
WITH vocabulary AS (
    SELECT word, count(*) AS titles
    FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(sku), '[^\t-\r\x85\pZ]+'))) AS word
          FROM tag_brand WHERE own_brand IS NULL)
    GROUP BY word
), entries AS (
    SELECT brand, lower(brand) AS entry, unnest(range(length(brand) + 1)) AS kept
    FROM brands
    WHERE regexp_full_match(brand, '[^\t-\r\x85\pZ]{5,}')
)
SELECT DISTINCT brand, word, (word <> entry)::INT AS distance, titles
FROM vocabulary
JOIN entries ON left(word, kept) = left(entry, kept)
WHERE substr(word, kept + 2) IN (substr(entry, kept + 1), substr(entry, kept + 2))
   OR substr(word, kept + 1) = substr(entry, kept + 2)
