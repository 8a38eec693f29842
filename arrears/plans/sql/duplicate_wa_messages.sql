-- Provider message ids carried by more than one distinct message id.
SELECT wa_message_id, COUNT(DISTINCT id) AS copies, MIN(id) AS first_id, MAX(id) AS last_id
FROM wa_chats
WHERE wa_message_id IS NOT NULL
GROUP BY wa_message_id
HAVING COUNT(DISTINCT id) > 1
