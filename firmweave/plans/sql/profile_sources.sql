WITH parsed AS (
    SELECT *, if(regexp_full_match(trim(value, $blanks), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'),
                 try_cast(trim(value, $blanks) AS DOUBLE), NULL) AS number
    FROM $cells WHERE is_valid
)
SELECT source, column_name, count(is_valid) AS row_count, count(value) AS non_null,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       avg(number) FILTER (isfinite(number)) AS mean, stddev_samp(number) FILTER (isfinite(number)) AS stddev
FROM (SELECT source, unnest(expected) AS column_name FROM $source_columns)
LEFT JOIN parsed USING (source, column_name)
GROUP BY source, column_name
