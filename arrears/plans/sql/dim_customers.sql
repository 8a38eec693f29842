-- Debtors per campaign membership, neither side filtered.
SELECT cc.customer_id AS id, cc.campaign_id, cu.company_id, cu.name, cu.phone_number,
       cu.loan_amount, cu.outstanding_amount, cu.due_date, cc.status
FROM campaign_customers cc
JOIN customers cu ON cu.id = cc.customer_id
