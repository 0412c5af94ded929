-- The three listing tables as stored, each row with its profile.
SELECT 'grocer' AS profile, * FROM grocer_listings
UNION ALL BY NAME SELECT 'marketplace' AS profile, * FROM marketplace_listings
UNION ALL BY NAME SELECT 'darkstore' AS profile, * FROM darkstore_listings
