-- Active client companies.
SELECT id, created_at, updated_at, name, type, client_type, project_name
FROM companies WHERE is_active = 1
