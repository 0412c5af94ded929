-- Pairs of post texts that share most of their three-word phrases.
WITH texts AS (
    SELECT post_text, list(DISTINCT page_url) AS page_urls,
           regexp_extract_all(lower(post_text), '[^\t-\r\x85\pZ]+') AS words
    FROM post_ledger
    GROUP BY post_text
), postings AS (
    SELECT post_text, len(phrases) AS size, unnest(phrases) AS phrase
    FROM (SELECT *, list_distinct([array_to_string(words[i:i + 2], ' ')
                                   FOR i IN range(1, len(words) - 1)]) AS phrases
          FROM texts)
), pairs AS (
    SELECT a.post_text AS text_a, b.post_text AS text_b,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM postings AS a JOIN postings AS b USING (phrase)
    WHERE a.post_text < b.post_text
    GROUP BY text_a, text_b, a.size, b.size
)
SELECT pairs.*, len(list_distinct(a.page_urls || b.page_urls)) AS pages
FROM pairs
JOIN texts AS a ON a.post_text = text_a
JOIN texts AS b ON b.post_text = text_b
WHERE similarity >= 0.7
