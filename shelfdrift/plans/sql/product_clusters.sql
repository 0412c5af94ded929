-- Product names connected by sharing four fifths of their words.
WITH RECURSIVE postings AS (
    SELECT basepack, len(words) AS size, unnest(words) AS word FROM name_words
), links AS (
    SELECT a.basepack AS here, b.basepack AS there
    FROM postings AS a JOIN postings AS b USING (word)
    GROUP BY a.basepack, b.basepack, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach AS (
    SELECT basepack, basepack AS here FROM name_words
    UNION
    SELECT basepack, there FROM reach JOIN links USING (here)
), named AS (
    SELECT basepack, min(here) AS cluster_name FROM reach GROUP BY basepack
), sizes AS (
    SELECT cluster_name, count(DISTINCT basepack) AS members, count(DISTINCT source) AS shops
    FROM named JOIN build_snapshots USING (basepack)
    GROUP BY cluster_name
)
SELECT * FROM named JOIN sizes USING (cluster_name)
