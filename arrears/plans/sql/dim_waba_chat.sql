-- Active messages with room fields and sender email.
SELECT m.wa_message_id, m.wa_chat_room_id, rm.wa_account_id, rm.phone_number, rm.unread_replies,
       rm.room_expiration_time, m.is_self, m.message, m.status, m.sent_timestamp,
       m.delivered_timestamp, m.read_timestamp, m.wa_campaign_detail_id, m.user_id,
       u.email AS user_email
FROM (SELECT * FROM wa_chats WHERE is_active = 1) m
LEFT JOIN users u ON u.id = m.user_id
LEFT JOIN wa_chat_rooms rm ON rm.id = m.wa_chat_room_id
