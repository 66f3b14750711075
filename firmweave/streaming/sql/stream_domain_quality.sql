SELECT source, make_timestamp(epoch_us(changed_at))::DATE AS day, count(*) AS messages,
       count(*) FILTER (change_type = 'delete') AS deletes, count(*) FILTER (NOT is_valid) AS invalid_domains,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600e6) AS late_messages
FROM $messages GROUP BY ALL
