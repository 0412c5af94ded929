-- Prices per gram, millilitre or piece.
WITH units(unit, factor, spellings) AS (VALUES
    ('g', 1, ['g', 'gm', 'gms', 'gram', 'grams']),
    ('g', 1000, ['kg', 'k.g']),
    ('ml', 1, ['ml']),
    ('ml', 1000, ['l', 'ltr', 'liter', 'liters', 'litre', 'litres']),
    ('pc', 1, ['pc', 'pcs', 'piece', 'pieces', 'pic', 'pics'])
), sized AS (
    SELECT *, regexp_extract(regexp_replace(lower(grammage), '[\t-\r\x85\pZ]', '', 'g'),
                             '^([0-9]{1,9}(?:\.[0-9]{1,6})?)([a-z.]+)$', ['number', 'spelling']) AS size
    FROM product_prices
)
SELECT source, snapshot_date, basepack, grammage, run_no, unit,
       (try_cast(size.number AS DECIMAL(24, 6)) * factor)::DECIMAL(18, 6) AS amount,
       price::DOUBLE / amount::DOUBLE AS unit_price,
       list_price::DOUBLE / amount::DOUBLE AS unit_list_price
FROM sized
JOIN units ON list_contains(spellings, size.spelling)
WHERE amount > 0
