-- Every value of every source column, nulls included.
SELECT 'social' AS source, is_valid, column_name, value
FROM (SELECT *, $valid_domain AS is_valid FROM social)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_valid)))
UNION ALL
SELECT 'listing', is_valid, column_name, value
FROM (SELECT *, $valid_domain AS is_valid FROM listing)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_valid)))
UNION ALL
SELECT 'website', is_valid, column_name, value
FROM (SELECT * EXCLUDE domain, $valid_domain AS is_valid FROM (SELECT *, root_domain AS domain FROM website))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_valid)))
