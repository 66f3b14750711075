-- The outcome for each entity and field under the standard rules.
WITH members AS MATERIALIZED $members, candidates AS MATERIALIZED $candidates, ballots AS $ballots
SELECT * FROM $tally
