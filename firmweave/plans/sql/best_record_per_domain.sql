SELECT *, count(*) OVER (PARTITION BY domain) AS records FROM $fused_companies
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY score DESC, category, country, region, phone, name) = 1
