SELECT country_key, category_key,
       row_number() OVER (PARTITION BY country_key, category_key ORDER BY score DESC, domain)::INT AS position,
       domain, name, phone, score
FROM (
    SELECT *, lower(trim(country, $blanks)) AS country_key, unnest($category_keys) AS category_key
    FROM $best_record_per_domain
)
WHERE country_key <> ''
QUALIFY position <= 10
