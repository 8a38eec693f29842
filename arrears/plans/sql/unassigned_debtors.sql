-- Fact rows with no agent.
SELECT company_id, campaign_id, campaign_flow_id, customer_id, customer_status, expiration_time
FROM fact_agent_assignments WHERE agent_id IS NULL
