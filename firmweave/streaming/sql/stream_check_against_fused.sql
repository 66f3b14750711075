WITH sent AS (
    SELECT update_id, domain, if(name <> '', nullif($name_words, []), NULL) AS words, $phone_digits AS digits
    FROM $messages WHERE source = 'social' AND is_valid AND change_type <> 'delete'
),
known AS (
    SELECT domain, name, score, if(name <> '', nullif($name_words, []), NULL) AS words, $phone_digits AS digits
    FROM $best_record_per_domain
)
SELECT update_id, domain, name AS fused_name, score AS fused_score, sent.words = known.words AS name_agrees,
       sent.digits = known.digits AS phone_agrees
FROM sent LEFT JOIN known USING (domain)
