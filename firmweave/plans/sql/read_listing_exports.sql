SELECT file_id, fields['address'] AS address, fields['category'] AS category, fields['city'] AS city,
       fields['country_code'] AS country_code, fields['country_name'] AS country_name, fields['name'] AS name,
       fields['phone'] AS phone, fields['phone_country_code'] AS phone_country_code,
       fields['raw_address'] AS raw_address, fields['raw_phone'] AS raw_phone,
       fields['region_code'] AS region_code, fields['region_name'] AS region_name, fields['text'] AS text,
       fields['zip_code'] AS zip_code, fields['domain'] AS domain
FROM $delivered_records WHERE source = 'listing'
