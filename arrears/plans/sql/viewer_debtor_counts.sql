-- Rows and distinct debtors per viewer and campaign of the overview mart.
SELECT user_view_as_id, campaign_id, COUNT(*) AS mart_rows, COUNT(DISTINCT customer_id) AS debtors
FROM mv_campaign_overview GROUP BY user_view_as_id, campaign_id
