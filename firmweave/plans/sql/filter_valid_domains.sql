SELECT source, domain, name, category, phone, country, region FROM $source_rows WHERE is_valid
