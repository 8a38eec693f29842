-- Active role grants with role, company and manager.
SELECT g.unique_id AS users_roles_unique_id, r.company_id AS company_id, g.user_id AS user_id,
       m.manager_id AS manager_id, r.name AS role_name, r.is_agent AS is_agent
FROM (SELECT * FROM users_roles WHERE is_active = 1) g
LEFT JOIN company_roles r ON r.id = g.role_id AND r.company_id = g.company_id
LEFT JOIN companies c ON c.id = g.company_id
LEFT JOIN companies_users_managers m ON m.company_id = g.company_id AND m.user_id = g.user_id
