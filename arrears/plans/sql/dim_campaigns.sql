-- Active campaigns per active channel detail.
SELECT k.id, k.company_id, k.name, k.description, k.start_date, k.end_date, k.latest_status,
       k.daily_start_time, k.daily_end_time, w.type AS type, w.provider_type AS wa_provider_type,
       w.id AS details_id
FROM (SELECT * FROM campaigns WHERE is_active = 1) k
JOIN (SELECT * FROM wa_campaign_details WHERE is_active = 1) w ON w.campaign_id = k.id
