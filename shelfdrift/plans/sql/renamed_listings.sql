-- Each dropped product's most similarly named new product of the same size and list price.
WITH later AS (
    SELECT *, {'size': grammage} AS pack FROM product_prices JOIN name_words USING (basepack)
), earlier AS (
    SELECT * REPLACE (run_no + 1 AS run_no) FROM later
)
SELECT DISTINCT ON (source, run_no, old.basepack, pack)
       source, new.snapshot_date, old.basepack AS old_basepack, old.grammage,
       new.basepack AS new_basepack, list_price,
       len(list_intersect(old.words, new.words))
           / greatest(len(list_distinct(old.words || new.words)), 1) AS similarity
FROM (SELECT * FROM earlier ANTI JOIN later USING (source, run_no, basepack, pack)) AS old
JOIN (SELECT * FROM later ANTI JOIN earlier USING (source, run_no, basepack, pack)) AS new
     USING (source, run_no, pack, list_price)
WHERE similarity >= 0.7
ORDER BY similarity DESC, new_basepack
