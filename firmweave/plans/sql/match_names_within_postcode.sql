-- DuckDB counts edits in bytes, so each pair's distinct code points are first renamed to single bytes.
WITH items AS (
    SELECT DISTINCT source, domain, lower(trim(country, $blanks)) AS country,
           lower(regexp_replace(zip_code, '[^A-Za-z0-9]', '', 'g')) AS postcode, lower(trim(name, $blanks)) AS name
    FROM $source_rows
),
pairs AS (
    SELECT country, postcode, s.domain AS social_domain, s.name AS social_name, l.domain AS listing_domain,
           l.name AS listing_name, list_distinct(string_split(s.name || l.name, '')) AS letters
    FROM items s JOIN items l USING (country, postcode)
    WHERE s.source = 'social' AND l.source = 'listing' AND '' NOT IN (country, postcode, s.name, l.name)
      AND abs(length(s.name) - length(l.name)) <= 2
)
SELECT * EXCLUDE letters, levenshtein(
    array_to_string([chr(list_position(letters, letter)) FOR letter IN string_split(social_name, '')], ''),
    array_to_string([chr(list_position(letters, letter)) FOR letter IN string_split(listing_name, '')], '')
)::INT AS edits
FROM pairs WHERE edits <= 2
