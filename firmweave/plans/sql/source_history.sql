WITH timed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY source, domain, branch ORDER BY changed_at, update_id) AS valid_to
    FROM $messages WHERE is_valid AND branch IS NOT NULL
)
SELECT source, update_id, domain, address, name, phone,
       row_number() OVER (PARTITION BY source, domain, branch ORDER BY changed_at, update_id)::INT AS version,
       changed_at AS valid_from, valid_to
FROM timed WHERE change_type <> 'delete'
