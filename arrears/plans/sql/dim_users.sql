-- Active staff accounts.
SELECT id, created_at, updated_at, email, phone, full_name, gender, birth_place, birth_date, is_superadmin
FROM users WHERE is_active = 1
