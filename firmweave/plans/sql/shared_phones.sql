WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY phone_key, domain) AS domain_rows
    FROM (SELECT source, domain, $phone_digits AS phone_key FROM $source_rows WHERE is_valid)
    WHERE phone_key IS NOT NULL
)
SELECT phone_key, count(DISTINCT domain) AS domains, count(*) AS row_count, count(DISTINCT source)::INT AS sources,
       first(domain ORDER BY domain_rows DESC, domain) AS top_domain
FROM mentions GROUP BY phone_key HAVING count(DISTINCT domain) > 1
