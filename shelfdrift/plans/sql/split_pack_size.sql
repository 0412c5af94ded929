-- The pack size and product name of each marketplace and darkstore title.
SELECT * FROM title_pack_sizes
WHERE sku IN (SELECT sku FROM raw_listings WHERE profile <> 'grocer')
