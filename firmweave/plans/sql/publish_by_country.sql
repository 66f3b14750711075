SELECT coalesce(c.country_code, 'unknown') AS country_code, f.*
FROM $fused_companies f LEFT JOIN countries c ON c.country_name = lower(trim(f.country, $blanks))
