-- Bronze snapshot: every row of campaigns, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       company_id, name, description, start_date, end_date, latest_status, daily_start_time, daily_end_time
FROM campaigns
