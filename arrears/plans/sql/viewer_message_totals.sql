-- Message totals per viewer and campaign, each (detail, user) pair once.
WITH vu AS (
    SELECT DISTINCT user_view_as_id, campaign_id, user_id FROM dim_user_view WHERE user_view_as_id IS NOT NULL
),
vc AS (
    SELECT DISTINCT user_view_as_id, campaign_id FROM vu
),
pairs AS (
    SELECT DISTINCT vu.user_view_as_id, vu.campaign_id, d.details_id, vu.user_id
    FROM vu JOIN (SELECT DISTINCT id, details_id FROM dim_campaigns) d ON d.id = vu.campaign_id
)
SELECT vc.user_view_as_id, vc.campaign_id,
       COALESCE((SELECT SUM(f.num_sent) FROM pairs p JOIN message_funnel f ON f.wa_campaign_detail_id = p.details_id AND f.user_id = p.user_id
                 WHERE p.user_view_as_id = vc.user_view_as_id AND p.campaign_id = vc.campaign_id), 0)::BIGINT AS num_sent,
       COALESCE((SELECT SUM(f.num_delivered) FROM pairs p JOIN message_funnel f ON f.wa_campaign_detail_id = p.details_id AND f.user_id = p.user_id
                 WHERE p.user_view_as_id = vc.user_view_as_id AND p.campaign_id = vc.campaign_id), 0)::BIGINT AS num_delivered,
       COALESCE((SELECT SUM(f.num_read) FROM pairs p JOIN message_funnel f ON f.wa_campaign_detail_id = p.details_id AND f.user_id = p.user_id
                 WHERE p.user_view_as_id = vc.user_view_as_id AND p.campaign_id = vc.campaign_id), 0)::BIGINT AS num_read,
       COALESCE((SELECT SUM(r.num_reply) FROM pairs p JOIN room_reply_counts r ON r.wa_campaign_detail_id = p.details_id AND r.user_id = p.user_id
                 WHERE p.user_view_as_id = vc.user_view_as_id AND p.campaign_id = vc.campaign_id), 0)::BIGINT AS num_reply
FROM vc
