WITH keyed AS (SELECT *, $phone_digits AS digits FROM $source_rows),
owned AS (
    SELECT digits, count(DISTINCT domain) AS owners, min(domain) AS owner
    FROM keyed WHERE is_valid AND source <> 'listing' GROUP BY digits
)
SELECT domain, name, address, phone, coalesce(owners, 0) AS owners, if(owners = 1, owner, NULL) AS linked_domain
FROM keyed LEFT JOIN owned USING (digits)
WHERE source = 'listing' AND (set_aside OR NOT is_valid)
