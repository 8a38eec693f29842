-- Rooms open per account and day; the peak is looked for at every opening and at midnight.
WITH spans AS (
    SELECT wa_account_id,
           coalesce(init_by_self_timestamp, room_expiration_time - INTERVAL 24 HOUR) AS b,
           coalesce(room_expiration_time, init_by_self_timestamp + INTERVAL 24 HOUR) AS e
    FROM wa_chat_rooms WHERE wa_account_id IS NOT NULL
),
daily AS (
    SELECT wa_account_id, b, e, CAST(unnest(generate_series(date_trunc('day', b), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS day
    FROM spans WHERE e > b
),
moments AS (
    SELECT DISTINCT wa_account_id, day, greatest(b, CAST(day AS TIMESTAMP)) AS m FROM daily
),
peaks AS (
    SELECT wa_account_id, day, max(n) AS peak FROM (
        SELECT m.wa_account_id, m.day, m.m, count(*) AS n
        FROM moments m JOIN daily d ON d.wa_account_id = m.wa_account_id AND d.day = m.day AND d.b <= m.m AND d.e > m.m
        GROUP BY ALL) GROUP BY ALL
),
opened AS (
    SELECT wa_account_id, day, count(*) AS n FROM daily GROUP BY ALL
)
SELECT o.wa_account_id, o.day, a.company_id, a.active_chat_limit, o.n AS open_rooms, p.peak AS peak_rooms,
       CAST(p.peak > a.active_chat_limit AS INTEGER) AS over_limit
FROM opened o JOIN peaks p USING (wa_account_id, day)
LEFT JOIN wa_accounts a ON a.id = o.wa_account_id AND a.is_active = 1
