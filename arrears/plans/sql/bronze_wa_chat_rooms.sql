-- Bronze snapshot: every row of wa_chat_rooms, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       wa_account_id, phone_number, unread_replies, room_expiration_time, init_by_self_timestamp
FROM wa_chat_rooms
