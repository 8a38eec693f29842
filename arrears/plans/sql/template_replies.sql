-- Every reply looks up the latest earlier outbound message of its room.
WITH single AS (
    SELECT DISTINCT ON (coalesce('m' || wa_message_id, 'i' || id)) * FROM wa_chats
    WHERE is_active = 1 AND sent_timestamp IS NOT NULL ORDER BY id
),
drawn AS (
    SELECT (SELECT max_by(o.id, (o.sent_timestamp, o.id)) FROM single o
            WHERE o.is_self = 1 AND o.wa_chat_room_id = r.wa_chat_room_id AND o.sent_timestamp < r.sent_timestamp
              AND o.sent_timestamp >= r.sent_timestamp - INTERVAL 24 HOUR) AS id
    FROM single r WHERE r.is_self = 0
)
SELECT d.wa_template_id, count(*) AS messages, count(*) FILTER (o.id IN (SELECT id FROM drawn WHERE id IS NOT NULL)) AS replied
FROM single o JOIN wa_campaign_details d ON d.id = o.wa_campaign_detail_id
WHERE o.is_self = 1 AND d.wa_template_id IS NOT NULL GROUP BY ALL
