-- Distinct debtors and fact rows per agent and flow.
SELECT campaign_flow_id, agent_id, COUNT(DISTINCT customer_id) AS assigned_debtors, COUNT(*) AS fact_rows
FROM fact_agent_assignments WHERE agent_id IS NOT NULL GROUP BY campaign_flow_id, agent_id
