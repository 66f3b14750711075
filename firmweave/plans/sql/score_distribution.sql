WITH fused AS MATERIALIZED $fused_companies
SELECT t.score, count(*) FILTER (f.score = t.score) AS records, count(*) AS records_kept,
       count(*) / (SELECT count(*) FROM fused) AS share_kept, count(DISTINCT f.domain) AS domains_kept
FROM (SELECT DISTINCT score FROM fused) t JOIN fused f ON f.score >= t.score
GROUP BY t.score
