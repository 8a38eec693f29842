-- Bronze snapshot: every row of wa_chats, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       wa_message_id, wa_chat_room_id, is_self, message, status, sent_timestamp, delivered_timestamp, read_timestamp, wa_campaign_detail_id, user_id, type, failed_reason, raw
FROM wa_chats
