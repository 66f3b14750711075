SELECT file_id, fields['root_domain'] AS root_domain, fields['domain_suffix'] AS domain_suffix,
       fields['language'] AS language, fields['legal_name'] AS legal_name, fields['main_city'] AS main_city,
       fields['main_country'] AS main_country, fields['main_region'] AS main_region, fields['phone'] AS phone,
       fields['site_name'] AS site_name, fields['tld'] AS tld, fields['s_category'] AS s_category
FROM $delivered_records WHERE source = 'website'
