WITH places AS (
    SELECT source, country, region, count(*) AS row_count,
           nullif(lower(trim(country, $blanks)), '') AS country_key,
           nullif(lower(trim(region, $blanks)), '') AS region_key
    FROM $source_rows GROUP BY source, country, region
),
coded AS (
    SELECT *, list_min([r.region_code FOR r IN regions IF r.region_name = region_key]) AS region_code
    FROM places LEFT JOIN countries ON country_name = country_key
)
SELECT source, country, region, row_count, country_code, region_code,
       CASE WHEN country_key IS NULL THEN 'missing_country' WHEN country_code IS NULL THEN 'unknown_country'
            WHEN region_key IS NULL THEN 'missing_region' WHEN region_code IS NULL THEN 'unknown_region'
            ELSE 'ok' END AS status
FROM coded
