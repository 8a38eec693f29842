-- Active messaging accounts.
SELECT id, company_id, phone_number, active_chat_limit, provider_type, status, wa_phone_number_id
FROM wa_accounts WHERE is_active = 1
