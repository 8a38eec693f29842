-- Bronze snapshot: every row of users_roles, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       user_id, role_id, company_id, unique_id
FROM users_roles
