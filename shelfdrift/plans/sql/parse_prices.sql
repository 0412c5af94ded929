-- Each card's list price and offer price.
WITH picked AS (
    SELECT DISTINCT profile, capture_id, pos_in_pg,
           CASE profile
               WHEN 'marketplace' THEN [substr(original_price, 3), current_price]
               ELSE [regexp_extract_all(shown, '[^\t-\r\x85\pZ]+')[2]
                     FOR shown IN [coalesce(price, original_price),
                                   coalesce(price_if_discounted, current_price)]]
           END AS numbers
    FROM raw_listings
), parsed AS (
    SELECT *, [try_cast(regexp_extract(replace(number, ',', ''),
                                       '^[\t-\r\x85\pZ]*([0-9]+(\.[0-9]+)?)[\t-\r\x85\pZ]*$', 1)
                        AS DECIMAL(18, 2)) FOR number IN numbers] AS amounts
    FROM picked
)
SELECT profile, capture_id, pos_in_pg,
       coalesce(amounts[1], CASE WHEN profile <> 'grocer' THEN amounts[2] END) AS list_price,
       amounts[2] AS offer_price
FROM parsed
