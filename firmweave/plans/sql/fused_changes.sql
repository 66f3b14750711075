WITH earlier AS MATERIALIZED $fused_companies, later AS MATERIALIZED $incremental_fusion,
marked AS (
    SELECT 'before' AS mark, * FROM earlier
    UNION ALL SELECT 'after', * FROM later
    UNION ALL SELECT 'removed', * FROM (SELECT * FROM earlier EXCEPT ALL SELECT * FROM later)
    UNION ALL SELECT 'added', * FROM (SELECT * FROM later EXCEPT ALL SELECT * FROM earlier)
)
SELECT domain,
       CASE WHEN NOT bool_or(mark = 'before') THEN 'added' WHEN NOT bool_or(mark = 'after') THEN 'removed'
            ELSE 'changed' END AS change,
       count(*) FILTER (mark = 'before') AS records_before, count(*) FILTER (mark = 'after') AS records_after,
       count(*) FILTER (mark = 'removed') AS records_removed, count(*) FILTER (mark = 'added') AS records_added,
       max(score) FILTER (mark = 'before') AS score_before, max(score) FILTER (mark = 'after') AS score_after
FROM marked GROUP BY domain HAVING bool_or(mark IN ('removed', 'added'))
