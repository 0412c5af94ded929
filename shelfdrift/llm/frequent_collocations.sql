WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), starts AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda i: words[i:i + 2])) AS words
    FROM split
), counts AS (
    SELECT lang, words[1:size] AS words, count(*) AS f
    FROM starts, (VALUES (0), (1), (2), (3)) AS sizes(size)
    WHERE size <= len(words) GROUP BY 1, 2 HAVING f >= 10
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS cut FROM counts WHERE len(words) > 1
), parts AS (
    SELECT cuts.*, head.words AS head, head.f AS l, tail.words AS tail, tail.f AS r,
           CAST(1000000 * CAST(a AS HUGEINT) * a // (CAST(head.f AS HUGEINT) * tail.f) AS BIGINT)
               AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[1:cut]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
), absorbed AS (
    SELECT lang, head AS words FROM parts WHERE 100 * a >= 50 * l
    UNION SELECT lang, tail FROM parts WHERE 100 * a >= 50 * r
), scored AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, score
    FROM parts ANTI JOIN absorbed USING (lang, words)
    QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, f AS n FROM counts WHERE len(words) = 0) USING (lang)
QUALIFY rank <= 2000
