SELECT *, count(*) OVER (PARTITION BY domain) AS domain_rows FROM listing WHERE $valid_domain
