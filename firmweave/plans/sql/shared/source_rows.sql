-- All rows of the three sources under common column names.
SELECT *, $valid_domain AS is_valid,
       source = 'listing' AND count(*) OVER (PARTITION BY source, domain) > 1 AS set_aside
FROM (
    SELECT 'social' AS source, domain, name, categories AS category, phone,
           country_name AS country, region_name AS region, city, zip_code, address
    FROM social
    UNION ALL
    SELECT 'listing', domain, name, category, phone, country_name, region_name, city, zip_code, address
    FROM listing
    UNION ALL
    SELECT 'website', root_domain, coalesce(nullif(legal_name, ''), site_name), s_category, phone,
           main_country, main_region, main_city, NULL, NULL
    FROM website
)
