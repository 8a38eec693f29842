-- Funnel per campaign detail and user over active messages.
SELECT wa_campaign_detail_id, user_id,
       COUNT(sent_timestamp) AS num_sent,
       COUNT(*) FILTER (WHERE sent_timestamp IS NOT NULL AND delivered_timestamp IS NOT NULL) AS num_delivered,
       COUNT(*) FILTER (WHERE sent_timestamp IS NOT NULL AND delivered_timestamp IS NOT NULL
                        AND read_timestamp IS NOT NULL) AS num_read
FROM wa_chats WHERE is_active = 1 AND user_id IS NOT NULL
GROUP BY wa_campaign_detail_id, user_id
