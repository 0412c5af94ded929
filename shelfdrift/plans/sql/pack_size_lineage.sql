-- Each shrunken size with the largest size that it descends from.
WITH RECURSIVE steps AS (
    SELECT DISTINCT basepack, unit, old_amount, new_amount FROM shrinkflation
), paths AS (
    SELECT basepack, unit, new_amount AS amount, old_amount AS original_amount, 1 AS shrinks
    FROM steps
    UNION
    SELECT basepack, unit, new_amount, original_amount, shrinks + 1
    FROM paths JOIN steps USING (basepack, unit)
    WHERE old_amount = amount
)
SELECT DISTINCT ON (basepack, unit, amount)
       *, (original_amount - amount)::DOUBLE / original_amount::DOUBLE AS total_shrink,
       (basepack, unit, amount) NOT IN (SELECT (basepack, unit, old_amount) FROM steps) AS is_last
FROM paths
ORDER BY original_amount DESC, shrinks
