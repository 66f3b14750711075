SELECT domain, count(*) AS row_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM listing WHERE $valid_domain GROUP BY domain
QUALIFY 100 * row_estimate >= total_rows
