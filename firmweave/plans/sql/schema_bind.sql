SELECT 'social' AS source, * FROM social
UNION ALL BY NAME
SELECT 'listing' AS source, * FROM listing
UNION ALL BY NAME
SELECT 'website' AS source, * FROM website
