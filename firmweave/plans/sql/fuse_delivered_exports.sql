WITH first_deliveries AS (SELECT min(file_id) AS file_id FROM export_files GROUP BY source, content),
social AS (SELECT * FROM $read_social_exports SEMI JOIN first_deliveries USING (file_id)),
listing AS (SELECT * FROM $read_listing_exports SEMI JOIN first_deliveries USING (file_id)),
website AS (SELECT * FROM $read_website_exports SEMI JOIN first_deliveries USING (file_id))
SELECT * FROM $fused_companies
