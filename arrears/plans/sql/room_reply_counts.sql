-- Replied rooms per detail and user derived from each room.
SELECT wa_campaign_detail_id, user_id, COUNT(*) FILTER (WHERE has_reply = 0) AS num_reply
FROM (
    SELECT wa_chat_room_id, MAX(wa_campaign_detail_id) AS wa_campaign_detail_id,
           MAX(user_id) AS user_id, MIN(is_self) AS has_reply
    FROM wa_chats WHERE is_active = 1 GROUP BY wa_chat_room_id
) rooms
GROUP BY wa_campaign_detail_id, user_id
