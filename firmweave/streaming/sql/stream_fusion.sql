WITH social AS (SELECT * FROM $social_decisions WHERE change_type <> 'delete'),
listing AS (SELECT * FROM $listing_decisions WHERE change_type <> 'delete'),
website AS (SELECT * FROM $website_decisions WHERE change_type <> 'delete')
SELECT * FROM $fused_companies
