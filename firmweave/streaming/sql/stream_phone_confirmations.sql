WITH reports AS (SELECT *, $phone_digits AS phone_key FROM $messages WHERE is_valid AND change_type <> 'delete')
SELECT s.update_id AS social_update_id, w.update_id AS website_update_id, domain, phone_key,
       greatest(s.changed_at, w.changed_at) AS confirmed_at
FROM reports s JOIN reports w USING (domain, phone_key)
WHERE s.source = 'social' AND w.source = 'website'
  AND abs(epoch_us(s.changed_at) - epoch_us(w.changed_at)) <= 72 * 3600e6
