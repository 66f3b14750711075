WITH members AS MATERIALIZED $members,
candidates AS MATERIALIZED (SELECT * FROM $candidates WHERE field = 'name'),
ballots AS (
    SELECT entity, field, source, ballot_rank, 0 AS place, value, region, list(DISTINCT word ORDER BY word) AS key
    FROM (SELECT *, unnest($unicode_words) AS word FROM (SELECT *, value AS name FROM candidates))
    WHERE word NOT IN (SELECT word FROM legal_forms) AND NOT list_contains($legal_words, word)
    GROUP BY ALL
)
SELECT domain, value AS name, defined, similarity FROM $tally
