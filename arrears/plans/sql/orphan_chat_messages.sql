-- Active messages with a missing room or an unknown sender, one row per problem.
SELECT id, wa_message_id, wa_chat_room_id, user_id, 'no_room' AS problem
FROM wa_chats WHERE is_active = 1 AND wa_chat_room_id IS NULL
UNION ALL
SELECT id, wa_message_id, wa_chat_room_id, user_id, 'unknown_room'
FROM wa_chats m WHERE is_active = 1 AND wa_chat_room_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wa_chat_rooms r WHERE r.id = m.wa_chat_room_id)
UNION ALL
SELECT id, wa_message_id, wa_chat_room_id, user_id, 'unknown_user'
FROM wa_chats m WHERE is_active = 1 AND user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = m.user_id)
