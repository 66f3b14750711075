-- The "ballots" of each winning group, with the one that is chosen.
WITH winners AS (
    SELECT entity, field, key, count(*)::INT AS similarity
    FROM ballots
    GROUP BY entity, field, key
    HAVING count(*) > 1
    QUALIFY row_number() OVER (PARTITION BY entity, field ORDER BY count(*) DESC, min([ballot_rank, place])) = 1
)
SELECT *, row_number() OVER (PARTITION BY entity, field ORDER BY ballot_rank, place)::INT AS position,
       row_number() OVER (
           PARTITION BY entity, field
           ORDER BY if(field IN ('location', 'city'), 0, length(value)) DESC, ballot_rank, place
       ) = 1 AS chosen
FROM ballots JOIN winners USING (entity, field, key)
