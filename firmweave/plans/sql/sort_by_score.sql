SELECT * FROM $fused_companies ORDER BY score DESC, domain, category, country, region, phone, name
