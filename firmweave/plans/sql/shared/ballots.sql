-- The ballots that the "candidates" cast. A category casts one for each label, at the label's place.
SELECT * FROM (
    SELECT entity, field, source, ballot_rank, 0 AS place, value, region,
           CASE field
               WHEN 'name' THEN nullif(to_json($name_words)::VARCHAR, '[]')
               WHEN 'phone' THEN $phone_digits
               ELSE lower(trim(value, $blanks))
           END AS key
    FROM (SELECT *, value AS name, value AS phone FROM candidates WHERE field <> 'category')
    UNION ALL
    SELECT entity, field, source, ballot_rank, min(place), label, NULL, lower(trim(label, $blanks))
    FROM (
        SELECT *, unnest(labels) AS label, generate_subscripts(labels, 1) AS place
        FROM (SELECT *, string_split(value, '|') AS labels FROM candidates WHERE field = 'category')
    )
    GROUP BY entity, field, source, ballot_rank, label
)
WHERE key <> ''
