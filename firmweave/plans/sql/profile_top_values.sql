WITH counted AS (
    SELECT source, column_name, value, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source, column_name) AS share
    FROM $cells GROUP BY source, column_name, value
)
SELECT source, column_name,
       row_number() OVER (PARTITION BY source, column_name ORDER BY row_count DESC, value)::INT AS position,
       value, row_count, share
FROM counted WHERE value IS NOT NULL
QUALIFY position <= 10
