WITH legal AS (
    SELECT domain, site_name, $unicode_words AS legal
    FROM (SELECT root_domain AS domain, legal_name AS name, site_name FROM website) WHERE $valid_domain
),
both_names AS (SELECT domain, legal, $unicode_words AS site FROM (SELECT *, site_name AS name FROM legal))
SELECT word, count(DISTINCT domain) AS domains,
       list_contains($legal_words, word) OR word IN (SELECT word FROM legal_forms) AS known
FROM (SELECT domain, legal[-1] AS word FROM both_names WHERE len(site) > 0 AND legal = site || [legal[-1]])
GROUP BY word
