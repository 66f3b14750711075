WITH members AS MATERIALIZED $members, candidates AS MATERIALIZED $candidates, ballots AS MATERIALIZED $ballots,
winning AS $winning_ballots
SELECT domain, field, loser.source, concat_ws(' / ', loser.value, loser.region) AS value,
       concat_ws(' / ', winning.value, winning.region) AS chosen, similarity
FROM (
    SELECT * FROM candidates
    SEMI JOIN ballots USING (entity, field, source)
    ANTI JOIN winning USING (entity, field, source)
) loser
JOIN winning USING (entity, field)
WHERE winning.chosen
