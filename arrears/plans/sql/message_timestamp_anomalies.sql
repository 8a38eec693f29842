-- Active messages whose status times contradict each other, one row per anomaly.
SELECT id, wa_message_id, wa_campaign_detail_id, user_id, sent_timestamp, delivered_timestamp, read_timestamp,
       'delivered_before_sent' AS anomaly
FROM wa_chats WHERE is_active = 1 AND delivered_timestamp < sent_timestamp
UNION ALL
SELECT id, wa_message_id, wa_campaign_detail_id, user_id, sent_timestamp, delivered_timestamp, read_timestamp,
       'delivered_without_sent'
FROM wa_chats WHERE is_active = 1 AND sent_timestamp IS NULL AND delivered_timestamp IS NOT NULL
UNION ALL
SELECT id, wa_message_id, wa_campaign_detail_id, user_id, sent_timestamp, delivered_timestamp, read_timestamp,
       'read_without_delivered'
FROM wa_chats WHERE is_active = 1 AND delivered_timestamp IS NULL AND read_timestamp IS NOT NULL
