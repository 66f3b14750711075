SELECT * FROM website ANTI JOIN $website_decisions USING (root_domain)
UNION ALL BY NAME
SELECT * FROM $website_decisions WHERE change_type <> 'delete'
