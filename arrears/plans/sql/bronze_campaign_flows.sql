-- Bronze snapshot: every row of campaign_flows, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       channel_specific_id, name, campaign_id, step, status, start_time, end_time, post_condition, channel_specific_type
FROM campaign_flows
