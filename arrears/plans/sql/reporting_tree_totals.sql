-- Team size, depth and message totals of each manager, through all levels.
SELECT r.company_id, r.manager_id, COUNT(*) FILTER (WHERE level = 1) AS direct_reports, COUNT(*) AS all_reports,
       MAX(level)::INT AS levels, COALESCE(SUM(s), 0)::BIGINT AS num_sent, COALESCE(SUM(d), 0)::BIGINT AS num_delivered,
       COALESCE(SUM(e), 0)::BIGINT AS num_read
FROM (
    WITH RECURSIVE links AS (
        SELECT DISTINCT company_id, manager_id, user_id FROM companies_users_managers
        WHERE company_id IS NOT NULL AND manager_id <> user_id
    ),
    reach(company_id, manager_id, user_id, level) USING KEY (company_id, manager_id, user_id) AS (
        SELECT company_id, manager_id, user_id, 1 FROM links
        UNION
        SELECT DISTINCT r.company_id, r.manager_id, l.user_id, r.level + 1
        FROM reach r
        JOIN links l ON l.company_id = r.company_id AND l.manager_id = r.user_id AND l.user_id <> r.manager_id
        LEFT JOIN recurring.reach k ON k.company_id = r.company_id AND k.manager_id = r.manager_id AND k.user_id = l.user_id
        WHERE k.level IS NULL
    )
    SELECT * FROM reach
) r
LEFT JOIN (
    SELECT user_id, SUM(num_sent) AS s, SUM(num_delivered) AS d, SUM(num_read) AS e FROM message_funnel GROUP BY user_id
) f ON f.user_id = r.user_id
GROUP BY r.company_id, r.manager_id
