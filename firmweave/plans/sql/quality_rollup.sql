SELECT ['region', 'country', NULL, 'all'][1 + grouping(country, region)] AS level, country, region,
       count(*) AS records, count(DISTINCT domain) AS domains, count(*) FILTER (phone <> '') AS with_phone,
       avg(score) AS mean_score, list_sort(list(score))[(count(*) + 1) // 2] AS median_score
FROM (
    SELECT * REPLACE (lower(trim(country, $blanks)) AS country, lower(trim(region, $blanks)) AS region)
    FROM $fused_companies
)
GROUP BY ROLLUP (country, region)
HAVING count(*) > 0
