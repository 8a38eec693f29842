-- Latest status row per agent and flow among active rows; ties to the larger id.
SELECT campaign_flow_id, user_id, status, COALESCE(updated_at, created_at) AS status_at, id AS source_id
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY campaign_flow_id, user_id
        ORDER BY COALESCE(updated_at, created_at) DESC NULLS LAST, id DESC) AS rn
    FROM campaign_flow_agents
    WHERE is_active = 1 AND campaign_flow_id IS NOT NULL AND user_id IS NOT NULL
) t
WHERE rn = 1
