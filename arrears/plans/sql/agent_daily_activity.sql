-- Outbound activity per sending user and day of sending.
SELECT user_id, CAST(sent_timestamp AS DATE) AS sent_date,
       COUNT(*) AS num_sent,
       COUNT(*) FILTER (WHERE delivered_timestamp IS NOT NULL) AS num_delivered,
       COUNT(*) FILTER (WHERE delivered_timestamp IS NOT NULL AND read_timestamp IS NOT NULL) AS num_read,
       COUNT(DISTINCT wa_chat_room_id) AS rooms
FROM wa_chats
WHERE is_active = 1 AND is_self = 1 AND user_id IS NOT NULL AND sent_timestamp IS NOT NULL
GROUP BY user_id, CAST(sent_timestamp AS DATE)
