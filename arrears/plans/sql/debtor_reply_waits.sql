-- Each inbound message is matched with the earliest later outbound one of its room.
WITH sent AS (
    SELECT * FROM wa_chats
    WHERE is_active = 1 AND wa_chat_room_id IS NOT NULL AND sent_timestamp IS NOT NULL AND is_self IN (0, 1)
),
answered AS (
    SELECT i.wa_chat_room_id, i.sent_timestamp, coalesce('m' || i.wa_message_id, 'i' || i.id) AS message,
           (SELECT min(o.sent_timestamp) FROM sent o
            WHERE o.wa_chat_room_id = i.wa_chat_room_id AND o.is_self = 1 AND o.sent_timestamp > i.sent_timestamp) AS answered_at
    FROM sent i WHERE i.is_self = 0
),
waits AS (
    SELECT wa_chat_room_id, answered_at, min(sent_timestamp) AS waiting_since, count(DISTINCT message) AS inbound_messages
    FROM answered GROUP BY ALL
)
SELECT wa_chat_room_id, waiting_since, inbound_messages, answered_at,
       (SELECT min(user_id) FROM sent o WHERE o.wa_chat_room_id = w.wa_chat_room_id AND o.is_self = 1 AND o.sent_timestamp = w.answered_at) AS answered_by,
       (epoch_us(answered_at) - epoch_us(waiting_since)) // 1000000 AS wait_seconds
FROM waits w
