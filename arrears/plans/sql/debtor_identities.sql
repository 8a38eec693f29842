-- Links are followed from record to record until nothing new is reached.
WITH RECURSIVE keys AS (
    SELECT id, 'loan ' || loan_id AS key FROM customers WHERE loan_id <> ''
    UNION
    SELECT id, 'phone ' || regexp_replace(digits, '^62', '0') FROM (SELECT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM customers) WHERE digits <> ''
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM keys a JOIN keys b USING (key)),
reached AS (
    SELECT id, id AS other FROM customers
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id AS customer_id, min(other) AS identity_id, count(*) AS customers FROM reached GROUP BY id
