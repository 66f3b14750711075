WITH listing AS (SELECT * EXCLUDE (copies) FROM $dedupe_listings)
SELECT * FROM $fused_companies
