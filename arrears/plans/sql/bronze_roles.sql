-- Bronze snapshot: every row of company_roles, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       company_id, name, is_agent
FROM company_roles
