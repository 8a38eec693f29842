-- Accounts of each visible user's company, per viewer.
SELECT v.user_view_as_id, v.user_view_as_email, v.user_id, v.full_name, v.email, v.company_id, v.company_name,
       a.id AS wa_account_id, a.wa_phone_number_id, a.phone_number, a.active_chat_limit, a.provider_type, a.status
FROM (SELECT DISTINCT user_view_as_id, user_view_as_email, user_id, full_name, email, company_id, company_name
      FROM dim_user_view) v
LEFT JOIN dim_wa_accounts a ON a.company_id = v.company_id
