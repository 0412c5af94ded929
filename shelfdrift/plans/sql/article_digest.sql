-- A message for each capture that adds posts, under the page name on its first article.
SELECT capture_id, page_url, page, new_posts, items_html
FROM (
    SELECT capture_id, count(*) AS new_posts,
           string_agg(concat('<br>', shown[1], ' [<a href="', shown[2], '">', shown[3], '</a>]'),
                      '' ORDER BY pos_in_pg) AS items_html
    FROM (
        SELECT *, [
            replace(replace(replace(replace(part, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                    '"', '&quot;')
            FOR part IN [if(length(post_text) < 65, post_text, left(post_text, 65) || ' ...'),
                         post_url, post_date]] AS shown
        FROM added_posts
    )
    GROUP BY capture_id
)
JOIN (
    SELECT capture_id, min_by(page_url, pos_in_pg) AS page_url,
           min_by(coalesce(page, ''), pos_in_pg) AS page
    FROM raw_posts GROUP BY capture_id
) USING (capture_id)
