-- The linked articles with the local date that each label means.
WITH labels AS (
    SELECT *, captured_at + INTERVAL 6 HOUR AS seen,
           regexp_extract_all(lower(split_part(post_date, ' at', 1)), '[^\t-\r\x85\pZ]+') AS parts,
           array_to_string(parts, ' ') AS label, try_cast(parts[1] AS INT) AS number,
           list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                          'september', 'october', 'november', 'december'], parts[2]) AS month
    FROM linked_articles
)
SELECT * EXCLUDE (seen, parts, label, number, month),
       CASE WHEN regexp_full_match(label, '[0-9]{1,3} [smhdwy]')
            THEN (seen - number * CASE parts[2] WHEN 's' THEN INTERVAL 1 SECOND
                                                WHEN 'm' THEN INTERVAL 1 MINUTE
                                                WHEN 'h' THEN INTERVAL 1 HOUR
                                                WHEN 'd' THEN INTERVAL 1 DAY
                                                WHEN 'w' THEN INTERVAL 7 DAY
                                                ELSE INTERVAL 1 YEAR END)::DATE
            WHEN regexp_full_match(label, '[0-9]{1,2} [a-z]+( [0-9]{4})?')
                 AND parts[3] IS DISTINCT FROM '0000'
            THEN try_cast(coalesce(parts[3], year(seen)::VARCHAR) || '-' || month || '-' || number AS DATE)
       END AS post_date_refined
FROM labels
