SELECT row_number() OVER (ORDER BY score DESC, domain, category, country, region, phone, name) AS position, *
FROM $fused_companies
