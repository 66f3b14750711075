SELECT country, region, nullif(lower(trim(country, $blanks)), '') AS location_key,
       country <> '' AND region <> '' AS is_defined, count(*) AS row_count
FROM $source_rows WHERE country IS NOT NULL AND region IS NOT NULL GROUP BY country, region
