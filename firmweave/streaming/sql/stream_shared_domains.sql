WITH addresses AS (
    SELECT domain, address, min(known_from) AS known_from
    FROM (
        SELECT domain, address, changed_at AS known_from FROM listing_updates WHERE change_type <> 'delete'
        UNION ALL
        SELECT domain, address, '-infinity'::TIMESTAMPTZ FROM listing
    )
    WHERE $valid_domain AND address IS NOT NULL AND domain NOT IN (SELECT domain FROM $shared_key_rows)
    GROUP BY domain, address
)
SELECT domain, list_sort(list(known_from))[2] AS shared_at, count(*) AS addresses
FROM addresses GROUP BY domain HAVING count(*) > 1
