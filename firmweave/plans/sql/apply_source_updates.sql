SELECT 'social' AS source, domain, address, name, categories AS category, phone, country_name AS country,
       region_name AS region, update_id
FROM $updated_social
UNION ALL
SELECT 'listing', domain, address, name, category, phone, country_name, region_name, update_id
FROM $updated_listing
UNION ALL
SELECT 'website', root_domain, NULL, coalesce(nullif(legal_name, ''), site_name), s_category, phone,
       main_country, main_region, update_id
FROM $updated_website
