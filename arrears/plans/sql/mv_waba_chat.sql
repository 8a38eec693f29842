-- Chat funnel and replied rooms per visibility row and campaign detail.
SELECT v.user_view_as_id, v.user_view_as_email, v.user_view_is_agent, v.user_id, v.email, v.full_name,
       v.is_agent, v.company_id, v.company_name, v.campaign_id, v.campaign_name, v.campaign_status,
       v.campaign_type, f.num_sent, f.num_delivered, f.num_read, p.num_reply
FROM dim_user_view v
LEFT JOIN dim_campaigns c ON c.id = v.campaign_id
LEFT JOIN message_funnel f ON f.wa_campaign_detail_id = c.details_id AND f.user_id = v.user_id
LEFT JOIN room_reply_counts p ON p.wa_campaign_detail_id = f.wa_campaign_detail_id AND p.user_id = f.user_id
