-- Messages per debtor and campaign, and the stage that outreach has reached.
WITH rooms AS (
    SELECT DISTINCT f.campaign_id, c.customer_id, r.wa_chat_room_id
    FROM wa_agent_customer_rooms r
    JOIN campaign_flow_customers c ON c.id = r.campaign_flow_customer_id
    JOIN campaign_flows f ON f.id = c.campaign_flow_id
),
totals AS (
    SELECT r.campaign_id, r.customer_id,
           COUNT(DISTINCT m.id) FILTER (WHERE is_self = 1 AND sent_timestamp IS NOT NULL) AS num_sent,
           COUNT(DISTINCT m.id) FILTER (WHERE is_self = 1 AND sent_timestamp IS NOT NULL AND read_timestamp IS NOT NULL) AS num_read,
           COUNT(DISTINCT m.id) FILTER (WHERE is_self = 0) AS num_reply,
           MAX(sent_timestamp) FILTER (WHERE is_self = 1) AS last_sent_at
    FROM rooms r JOIN wa_chats m ON m.wa_chat_room_id = r.wa_chat_room_id AND m.is_active = 1
    GROUP BY r.campaign_id, r.customer_id
)
SELECT d.campaign_id, d.id AS customer_id, d.outstanding_amount, COALESCE(num_sent, 0) AS num_sent,
       COALESCE(num_read, 0) AS num_read, COALESCE(num_reply, 0) AS num_reply, last_sent_at,
       CASE WHEN num_reply > 0 THEN 'replied' WHEN num_read > 0 THEN 'read' WHEN num_sent > 0 THEN 'sent' ELSE 'none' END AS stage
FROM (SELECT DISTINCT campaign_id, id, outstanding_amount FROM dim_customers WHERE campaign_id IS NOT NULL AND id IS NOT NULL) d
LEFT JOIN totals t ON t.campaign_id = d.campaign_id AND t.customer_id = d.id
