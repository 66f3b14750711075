SELECT * FROM social ANTI JOIN $social_decisions USING (domain)
UNION ALL BY NAME
SELECT * FROM $social_decisions WHERE change_type <> 'delete'
