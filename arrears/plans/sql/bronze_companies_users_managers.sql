-- Bronze snapshot: every row of companies_users_managers, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       company_id, user_id, manager_id
FROM companies_users_managers
