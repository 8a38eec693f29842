-- Bronze snapshot: every row of users, audit envelope first.
SELECT id, is_active, created_at, created_by, updated_at, updated_by, deleted_at, deleted_by,
       email, phone, full_name, gender, birth_place, birth_date, is_superadmin
FROM users
