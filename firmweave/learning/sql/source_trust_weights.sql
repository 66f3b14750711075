WITH RECURSIVE contested AS MATERIALIZED (
    WITH members AS MATERIALIZED $members, candidates AS $candidates
    SELECT entity, field, source, key FROM $ballots WHERE field <> 'category'
    QUALIFY count(*) OVER (PARTITION BY entity, field) > 1
),
estimates (iteration, field, source, ballots, trust) AS (
    SELECT 0, field, source, count(*), 1::DOUBLE FROM contested GROUP BY field, source
    UNION ALL
    SELECT iteration + 1, field, source, count(*), avg(belief)
    FROM (
        SELECT iteration, field, source,
               sum(trust) OVER (PARTITION BY entity, field, key) / sum(trust) OVER (PARTITION BY entity, field) AS belief
        FROM contested JOIN estimates USING (field, source) WHERE iteration < 10
    )
    GROUP BY iteration, field, source
)
SELECT field, source, ballots, trust FROM estimates WHERE iteration = 10
