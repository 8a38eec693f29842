-- Every recorded agent status per visible user and flow step.
SELECT v.user_view_as_id, v.user_view_as_email, v.user_id, v.full_name, v.email, v.campaign_id,
       v.campaign_name, v.campaign_status, f.name AS campaign_flow_name, f.step AS campaign_flow_step,
       a.status
FROM (SELECT DISTINCT user_view_as_id, user_view_as_email, user_id, full_name, email, campaign_id,
             campaign_name, campaign_status FROM dim_user_view) v
JOIN (SELECT DISTINCT id, campaign_id, name, step FROM campaign_flows) f ON f.campaign_id = v.campaign_id
JOIN (SELECT DISTINCT user_id, campaign_flow_id, status FROM campaign_flow_agents) a
  ON a.user_id = v.user_id AND a.campaign_flow_id = f.id
