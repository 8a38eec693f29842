-- Agent and debtor pairs per flow after a full join of active rows.
SELECT k.company_id, f.campaign_id, p.campaign_flow_id, p.agent_id, p.agent_status, p.customer_id,
       p.customer_status, p.expiration_time, p.total_unread, p.last_interact_time
FROM (
    SELECT COALESCE(a.campaign_flow_id, c.campaign_flow_id) AS campaign_flow_id,
           COALESCE(a.user_id, c.user_id) AS agent_id, a.status AS agent_status,
           c.customer_id, c.status AS customer_status, c.expiration_time, c.total_unread,
           c.last_interact_time
    FROM (SELECT * FROM campaign_flow_agents WHERE is_active = 1) a
    FULL OUTER JOIN (SELECT * FROM campaign_flow_customers WHERE is_active = 1) c
      ON a.campaign_flow_id = c.campaign_flow_id AND a.user_id = c.user_id
) p
LEFT JOIN campaign_flows f ON f.id = p.campaign_flow_id
LEFT JOIN campaigns k ON k.id = f.campaign_id
