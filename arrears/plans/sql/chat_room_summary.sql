-- Per room: counts by direction, first and last send, replied flag.
SELECT wa_chat_room_id, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE is_self = 0) AS inbound,
       COUNT(*) FILTER (WHERE is_self = 1) AS outbound,
       MIN(sent_timestamp) AS first_sent_at, MAX(sent_timestamp) AS last_sent_at,
       CASE WHEN COUNT(*) FILTER (WHERE is_self = 0) > 0 THEN 1 ELSE 0 END::INTEGER AS has_reply
FROM wa_chats
WHERE is_active = 1 AND wa_chat_room_id IS NOT NULL
GROUP BY wa_chat_room_id
