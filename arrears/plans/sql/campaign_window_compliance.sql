-- Outbound messages sent outside their campaign's daily hours, per campaign and sending user.
WITH sent AS (
    SELECT k.id AS campaign_id, m.user_id, k.daily_start_time, k.daily_end_time,
           EXTRACT(hour FROM m.sent_timestamp) * 3600 + EXTRACT(minute FROM m.sent_timestamp) * 60
             + EXTRACT(second FROM m.sent_timestamp) AS t,
           CASE WHEN regexp_full_match(k.daily_start_time, '([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?')
                 AND CAST(regexp_extract(k.daily_start_time, '^([0-9]{1,2})', 1) AS INTEGER) <= 23
                THEN CAST(regexp_extract(k.daily_start_time, '^([0-9]{1,2}):([0-5][0-9])', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(k.daily_start_time, '^([0-9]{1,2}):([0-5][0-9])', 2) AS INTEGER) * 60
                   + COALESCE(TRY_CAST(regexp_extract(k.daily_start_time, '^[0-9]{1,2}:[0-5][0-9]:([0-5][0-9])$', 1) AS INTEGER), 0)
           END AS s,
           CASE WHEN regexp_full_match(k.daily_end_time, '([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?')
                 AND CAST(regexp_extract(k.daily_end_time, '^([0-9]{1,2})', 1) AS INTEGER) <= 23
                THEN CAST(regexp_extract(k.daily_end_time, '^([0-9]{1,2}):([0-5][0-9])', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(k.daily_end_time, '^([0-9]{1,2}):([0-5][0-9])', 2) AS INTEGER) * 60
                   + COALESCE(TRY_CAST(regexp_extract(k.daily_end_time, '^[0-9]{1,2}:[0-5][0-9]:([0-5][0-9])$', 1) AS INTEGER), 0)
           END AS e
    FROM wa_chats m
    JOIN wa_campaign_details d ON d.id = m.wa_campaign_detail_id
    JOIN campaigns k ON k.id = d.campaign_id
    WHERE m.is_active = 1 AND m.is_self = 1 AND m.user_id IS NOT NULL AND m.sent_timestamp IS NOT NULL
)
SELECT campaign_id, user_id, daily_start_time, daily_end_time, COUNT(*) AS messages,
       CASE WHEN bool_and(s IS NOT NULL AND e IS NOT NULL)
            THEN COUNT(*) FILTER (WHERE CASE WHEN s <= e THEN t < s OR t > e ELSE t > e AND t < s END) END
         AS outside_window
FROM sent
GROUP BY campaign_id, user_id, daily_start_time, daily_end_time
