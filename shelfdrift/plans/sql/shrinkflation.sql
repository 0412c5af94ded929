-- Packs that gave way to slightly smaller ones with a higher unit price.
WITH packs AS (
    SELECT source, basepack, unit, amount, run_no, snapshot_date, min(unit_list_price) AS price
    FROM unit_prices
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (run_no + 1 AS run_no) FROM packs
)
SELECT source, new.snapshot_date, basepack, unit, old.amount AS old_amount,
       new.amount AS new_amount, new.price / old.price - 1 AS unit_price_rise
FROM (SELECT * FROM earlier ANTI JOIN packs USING (source, basepack, unit, amount, run_no)) AS old
JOIN (SELECT * FROM packs ANTI JOIN earlier USING (source, basepack, unit, amount, run_no)) AS new
     USING (source, basepack, unit, run_no)
WHERE new.amount < old.amount AND new.amount >= 0.75 * old.amount::DECIMAL(30, 6)
  AND new.price > 1.001 * old.price
