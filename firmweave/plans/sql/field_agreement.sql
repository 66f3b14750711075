WITH members AS MATERIALIZED $members, candidates AS $candidates, ballots AS $ballots
SELECT domain, field, position, source, value, region, similarity, chosen
FROM $winning_ballots JOIN (SELECT DISTINCT entity, domain FROM members) USING (entity)
