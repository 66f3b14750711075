SELECT source, domain, count(*) AS row_count, is_valid FROM $source_rows GROUP BY ALL
