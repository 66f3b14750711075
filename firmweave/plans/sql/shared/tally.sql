-- The outcome for each entity and field, given its "candidates" and "ballots".
WITH counted AS (
    SELECT *, sum(is_defined::INT) OVER own::INT AS defined, count(*) OVER own::INT AS sources
    FROM candidates
    WINDOW own AS (PARTITION BY entity, field)
),
fallback AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (
        PARTITION BY entity, field ORDER BY value IS NULL, if(defined = 1, ballot_rank, trust_rank)
    ) = 1
)
SELECT entity, field, f.domain, f.set_aside, f.sources, f.defined, coalesce(w.similarity, 0) AS similarity,
       coalesce(w.value, if(f.defined > 0, f.value, '')) AS value,
       if(field = 'location', coalesce(w.region, if(f.defined > 0, f.region, '')), NULL) AS region,
       coalesce(w.source, if(f.defined > 0, f.source, NULL)) AS source,
       CASE WHEN w.chosen THEN 'agreed' WHEN f.defined = 0 THEN 'empty' WHEN f.defined = 1 THEN 'sole'
            ELSE 'trusted' END AS rule
FROM fallback f LEFT JOIN (SELECT * FROM $winning_ballots WHERE chosen) w USING (entity, field)
