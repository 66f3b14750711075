WITH best AS (
    SELECT domain, key, count(*) AS votes
    FROM (SELECT domain, unnest($category_keys) AS key FROM $source_rows)
    GROUP BY domain, key
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, key) = 1
)
SELECT domain, name, address, category, key AS chain_category, coalesce(votes, 0) AS votes
FROM listing JOIN $shared_domain_kinds USING (domain) LEFT JOIN best USING (domain)
WHERE kind = 'chain'
