WITH members AS MATERIALIZED $members,
candidates AS MATERIALIZED (SELECT * FROM $candidates WHERE field = 'phone'),
dialled AS (
    SELECT entity, source, $phone_digits AS digits, dial_code
    FROM members LEFT JOIN countries ON country_name = lower(trim(country, $blanks))
),
ballots AS (
    SELECT candidates.*, 0 AS place,
           CASE WHEN digits LIKE '00%' THEN digits[3:]
                WHEN digits LIKE '0%' AND dial_code IS NOT NULL THEN dial_code || digits[2:]
                ELSE digits END AS key
    FROM candidates JOIN dialled USING (entity, source) WHERE key <> ''
)
SELECT domain, value AS phone, defined, similarity FROM $tally
