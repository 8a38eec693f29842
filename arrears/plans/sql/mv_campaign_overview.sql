-- Debtors visible per viewer and campaign.
SELECT v.user_view_as_id, v.user_view_as_email, v.campaign_id, v.campaign_name, v.campaign_status,
       k.id AS customer_id, k.name AS customer_name, k.phone_number AS customer_phone_number,
       k.loan_amount AS customer_loan_amount, k.outstanding_amount AS customer_outstanding_amount,
       k.status AS customer_status
FROM (SELECT DISTINCT user_view_as_id, user_view_as_email, user_view_is_agent, user_id, company_id,
             campaign_id, campaign_name, campaign_status
      FROM dim_user_view WHERE user_view_is_agent = 1) v
LEFT JOIN (SELECT DISTINCT agent_id, company_id, campaign_id, customer_id FROM fact_agent_assignments) a
  ON a.agent_id = v.user_id AND a.campaign_id = v.campaign_id
LEFT JOIN dim_customers k ON k.id = a.customer_id AND k.campaign_id = a.campaign_id
UNION ALL
SELECT v.user_view_as_id, v.user_view_as_email, v.campaign_id, v.campaign_name, v.campaign_status,
       k.id, k.name, k.phone_number, k.loan_amount, k.outstanding_amount, k.status
FROM (SELECT DISTINCT user_view_as_id, user_view_as_email, user_view_is_agent, campaign_id,
             campaign_name, campaign_status
      FROM dim_user_view WHERE user_view_is_agent = 0) v
LEFT JOIN dim_customers k ON k.campaign_id = v.campaign_id
