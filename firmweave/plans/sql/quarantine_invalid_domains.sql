SELECT source, domain, name, phone, if(coalesce(domain, '') = '', 'missing', 'malformed') AS reason
FROM $source_rows WHERE NOT is_valid
