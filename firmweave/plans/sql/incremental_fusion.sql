WITH social AS $updated_social, listing AS $updated_listing, website AS $updated_website
SELECT * FROM $fused_companies
