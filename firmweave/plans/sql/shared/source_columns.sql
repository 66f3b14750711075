-- The columns of each source, in order.
SELECT 'social' AS source, [
    'domain', 'address', 'categories', 'city', 'country_code', 'country_name', 'description', 'email', 'link',
    'name', 'page_type', 'phone', 'phone_country_code', 'region_code', 'region_name', 'zip_code'
] AS expected
UNION ALL
SELECT 'listing', [
    'address', 'category', 'city', 'country_code', 'country_name', 'name', 'phone', 'phone_country_code',
    'raw_address', 'raw_phone', 'region_code', 'region_name', 'text', 'zip_code', 'domain'
]
UNION ALL
SELECT 'website', [
    'root_domain', 'domain_suffix', 'language', 'legal_name', 'main_city', 'main_country', 'main_region',
    'phone', 'site_name', 'tld', 's_category'
]
