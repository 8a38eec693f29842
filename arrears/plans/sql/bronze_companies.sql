-- Bronze snapshot: every row of companies, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       name, type, client_type, project_name
FROM companies
