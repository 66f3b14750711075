WITH earlier AS MATERIALIZED (SELECT domain, '1:' || cluster AS old_id FROM $company_clusters),
later AS MATERIALIZED (
    WITH social AS $updated_social, listing AS $updated_listing, website AS $updated_website
    SELECT domain, cluster FROM $company_clusters
),
heirs AS (
    SELECT old_id, cluster, count(*) AS domains FROM earlier JOIN later USING (domain) GROUP BY old_id, cluster
    QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY count(*) DESC, cluster) = 1
),
inherited AS (SELECT cluster, first(old_id ORDER BY domains DESC, old_id) AS id FROM heirs GROUP BY cluster),
named AS (SELECT domain, coalesce(id, '2:' || cluster) AS company_id FROM later LEFT JOIN inherited USING (cluster)),
redirects AS (SELECT old_id, id AS redirect_id FROM heirs JOIN inherited USING (cluster))
SELECT domain, old_id, company_id, redirect_id,
       CASE WHEN old_id IS NULL THEN 'added' WHEN company_id IS NULL THEN 'removed'
            WHEN old_id = company_id THEN 'kept' ELSE 'moved' END AS status
FROM earlier FULL JOIN named USING (domain) LEFT JOIN redirects USING (old_id)
