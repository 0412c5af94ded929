-- Each product price beside the same product's prices one run earlier, null if it was absent.
SELECT now.*, old.price AS old_price, old.list_price AS old_list_price
FROM product_prices AS now
LEFT JOIN product_prices AS old
       ON (old.source, old.basepack, old.run_no + 1) = (now.source, now.basepack, now.run_no)
      AND old.grammage IS NOT DISTINCT FROM now.grammage
