WITH social AS (SELECT * REPLACE ($repaired_domain AS domain) FROM social),
listing AS (SELECT * REPLACE ($repaired_domain AS domain) FROM listing),
website AS (SELECT * REPLACE ($repaired_domain AS root_domain) FROM (SELECT *, root_domain AS domain FROM website))
SELECT * FROM $fused_companies
