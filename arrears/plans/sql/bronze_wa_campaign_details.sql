-- Bronze snapshot: every row of wa_campaign_details, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       campaign_id, wa_template_id, type, provider_type
FROM wa_campaign_details
