WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT domain, $phone_digits AS digits FROM $source_rows WHERE is_valid AND NOT set_aside
),
connecting AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY digits) <= 10),
edges AS MATERIALIZED (SELECT a.domain AS a, b.domain AS b FROM connecting a JOIN connecting b USING (digits)),
reach (domain, other) AS (
    SELECT domain, domain FROM held
    UNION
    SELECT domain, b FROM reach JOIN edges ON a = other
)
SELECT domain, min(other) AS cluster, count(*) AS cluster_size FROM reach GROUP BY domain
