-- Every role row with each of its viewers, for every campaign of its company.
WITH viewers AS (
    SELECT r AS seat, r.user_id AS viewer, a.email AS viewer_email, r.is_agent AS viewer_is_agent
    FROM dim_roles r JOIN dim_users a ON a.id = r.user_id
    UNION ALL
    SELECT r, r.manager_id, a.email, own.is_agent
    FROM dim_roles r
    LEFT JOIN dim_users a ON a.id = r.manager_id
    LEFT JOIN dim_roles own ON (own.user_id, own.company_id) = (r.manager_id, r.company_id)
    WHERE r.manager_id IS NOT NULL
)
SELECT viewer AS user_view_as_id, viewer_email AS user_view_as_email, viewer_is_agent AS user_view_is_agent,
       seat.user_id, seat.manager_id, person.email, person.full_name, person.is_superadmin,
       seat.company_id, firm.name AS company_name, seat.users_roles_unique_id AS role_id, seat.role_name, seat.is_agent,
       campaign.id AS campaign_id, campaign.name AS campaign_name, campaign.latest_status AS campaign_status, campaign.type AS campaign_type
FROM viewers
JOIN dim_users person ON person.id = seat.user_id
JOIN dim_companies firm ON firm.id = seat.company_id
JOIN dim_campaigns campaign ON campaign.company_id = firm.id
