-- The distinct lower-cased words of each product name.
SELECT basepack, list_distinct(regexp_extract_all(lower(basepack), '[^\t-\r\x85\pZ]+')) AS words
FROM (SELECT DISTINCT basepack FROM build_snapshots)
