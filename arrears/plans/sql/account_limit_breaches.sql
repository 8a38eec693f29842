-- Rooms open at each moment are counted one by one; neighbouring moments over the limit form a breach.
WITH spans AS (
    SELECT r.wa_account_id, a.company_id, a.active_chat_limit, r.created_by AS agent,
           coalesce(r.init_by_self_timestamp, r.room_expiration_time - INTERVAL 24 HOUR) AS opened,
           coalesce(r.room_expiration_time, r.init_by_self_timestamp + INTERVAL 24 HOUR) AS closed
    FROM wa_chat_rooms r JOIN wa_accounts a ON a.id = r.wa_account_id AND a.is_active = 1 AND a.active_chat_limit IS NOT NULL
),
held AS (SELECT * FROM spans WHERE closed > opened),
moments AS (SELECT wa_account_id, active_chat_limit, opened AS moment FROM held UNION SELECT wa_account_id, active_chat_limit, closed FROM held),
levels AS (
    SELECT m.*, (SELECT count(*) FROM held h WHERE h.wa_account_id = m.wa_account_id AND h.opened <= m.moment AND h.closed > m.moment) AS busy
    FROM moments m
),
numbered AS (
    SELECT *, lead(moment) OVER w AS until, count(*) FILTER (busy <= greatest(active_chat_limit, 0)) OVER w AS calm_before
    FROM levels WINDOW w AS (PARTITION BY wa_account_id ORDER BY moment)
),
breaches AS (
    SELECT wa_account_id, min(moment) AS breach_start, max(until) AS breach_end, max(busy) AS peak_rooms
    FROM numbered WHERE busy > greatest(active_chat_limit, 0) GROUP BY wa_account_id, calm_before
)
SELECT b.wa_account_id, h.company_id, h.active_chat_limit, b.breach_start, b.breach_end, b.peak_rooms, count(*) AS rooms,
       coalesce(list_sort(list(DISTINCT h.agent) FILTER (h.agent IS NOT NULL)), []) AS agent_ids
FROM breaches b JOIN held h ON h.wa_account_id = b.wa_account_id AND h.opened < b.breach_end AND h.closed > b.breach_start
GROUP BY ALL
