SELECT source, column_name, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS row_count, count(DISTINCT value) AS distinct_values, min(value) AS example
FROM $cells WHERE column_name IN ('phone', 'raw_phone', 'zip_code') AND value IS NOT NULL
GROUP BY ALL
