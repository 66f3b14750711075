WITH labels AS (
    SELECT category, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM (SELECT DISTINCT category, string_split(category, '|') AS pieces FROM $source_rows)
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY min(place))::INT AS position, token,
       lower(trim(token, $blanks)) AS token_key
FROM labels WHERE trim(token, $blanks) <> '' GROUP BY category, token
