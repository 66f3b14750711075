SELECT file_id, fields['domain'] AS domain, fields['address'] AS address, fields['categories'] AS categories,
       fields['city'] AS city, fields['country_code'] AS country_code, fields['country_name'] AS country_name,
       fields['description'] AS description, fields['email'] AS email, fields['link'] AS link,
       fields['name'] AS name, fields['page_type'] AS page_type, fields['phone'] AS phone,
       fields['phone_country_code'] AS phone_country_code, fields['region_code'] AS region_code,
       fields['region_name'] AS region_name, fields['zip_code'] AS zip_code
FROM $delivered_records WHERE source = 'social'
