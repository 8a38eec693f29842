-- Funnel and replied rooms per active campaign detail.
SELECT c.details_id, c.id AS campaign_id, c.company_id,
       COALESCE((SELECT SUM(num_sent) FROM message_funnel f WHERE f.wa_campaign_detail_id = c.details_id), 0)::BIGINT AS num_sent,
       COALESCE((SELECT SUM(num_delivered) FROM message_funnel f WHERE f.wa_campaign_detail_id = c.details_id), 0)::BIGINT AS num_delivered,
       COALESCE((SELECT SUM(num_read) FROM message_funnel f WHERE f.wa_campaign_detail_id = c.details_id), 0)::BIGINT AS num_read,
       COALESCE((SELECT SUM(num_reply) FROM room_reply_counts p WHERE p.wa_campaign_detail_id = c.details_id), 0)::BIGINT AS num_reply
FROM dim_campaigns c
