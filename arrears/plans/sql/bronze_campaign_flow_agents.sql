-- Bronze snapshot: every row of campaign_flow_agents, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       campaign_flow_id, user_id, status
FROM campaign_flow_agents
