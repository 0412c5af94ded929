-- The sightings of posts that the ledger does not hold.
SELECT * FROM dated_articles AS p
WHERE NOT EXISTS (SELECT 1 FROM post_ledger AS known
                  WHERE known.page_url = p.page_url AND known.post_text = p.post_text
                    AND known.post_date_refined IS NOT DISTINCT FROM p.post_date_refined)
