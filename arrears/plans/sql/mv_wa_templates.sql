-- Templates of each visible user's company, per viewer.
SELECT v.user_view_as_id, v.user_view_as_email, v.user_id, v.full_name, v.email, v.company_id, v.company_name,
       t.id AS wa_template_id, t.type AS wa_template_type, t.provider_type AS wa_template_provider_type,
       t.name AS wa_template_name, t.status AS wa_template_status, t.meta_template_name AS wa_meta_template_name,
       t.rejected_reason AS wa_template_rejected_reason
FROM (SELECT DISTINCT user_view_as_id, user_view_as_email, user_id, full_name, email, company_id, company_name
      FROM dim_user_view) v
LEFT JOIN dim_wa_templates t ON t.company_id = v.company_id
