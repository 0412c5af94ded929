-- Three-week stretches in which most shops moved a product's list price the same way.
WITH compared AS (
    SELECT *, list_price::DOUBLE / old_list_price::DOUBLE - 1 AS change,
           CASE WHEN list_price > old_list_price THEN 'rise'
                WHEN list_price < old_list_price THEN 'cut' END AS move
    FROM consecutive_prices WHERE old_list_price IS NOT NULL
), qualifying AS (
    SELECT starts.*, count(DISTINCT source) FILTER (move = direction) AS shops_moved,
           count(DISTINCT source) AS shops_compared,
           median(change) FILTER (move = direction) AS median_change
    FROM (SELECT DISTINCT basepack, grammage, move AS direction, week FROM compared) AS starts
    JOIN compared ON compared.basepack = starts.basepack
     AND compared.grammage IS NOT DISTINCT FROM starts.grammage
     AND compared.week - starts.week BETWEEN 0 AND 14
    GROUP BY ALL HAVING shops_moved >= 3 AND 2 * shops_moved >= shops_compared
)
SELECT * FROM qualifying AS wave WHERE NOT EXISTS (
    SELECT 1 FROM qualifying AS other
    WHERE other.basepack = wave.basepack AND other.grammage IS NOT DISTINCT FROM wave.grammage
      AND other.direction = wave.direction AND abs(other.week - wave.week) <= 14
      AND (other.shops_moved > wave.shops_moved
           OR other.shops_moved = wave.shops_moved AND other.week < wave.week))
