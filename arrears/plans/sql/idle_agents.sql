-- Active agent rows with no active debtor of theirs in the flow.
SELECT a.id, a.campaign_flow_id, a.user_id AS agent_id, a.status AS agent_status
FROM campaign_flow_agents a
WHERE a.is_active = 1 AND NOT EXISTS (
    SELECT 1 FROM campaign_flow_customers c
    WHERE c.is_active = 1 AND c.campaign_flow_id = a.campaign_flow_id AND c.user_id = a.user_id)
