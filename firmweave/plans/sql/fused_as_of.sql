WITH cutoff AS (SELECT max(changed_at) - INTERVAL 168 HOUR FROM $messages WHERE is_valid AND branch IS NOT NULL),
social_updates AS (SELECT * FROM social_updates WHERE changed_at <= (FROM cutoff)),
listing_updates AS (SELECT * FROM listing_updates WHERE changed_at <= (FROM cutoff)),
website_updates AS (SELECT * FROM website_updates WHERE changed_at <= (FROM cutoff))
SELECT * FROM $incremental_fusion
