-- KPIs of the default-filtered leads.
SELECT count(*) AS leads, count(*) FILTER (WHERE l.lead_category = 'Hot') AS hot,
       count(*) FILTER (WHERE l.lead_category = 'Medium') AS medium, avg(l.lead_score) AS mean_lead_score,
       COALESCE(sum(l.expected_value), 0.0) AS total_expected_value
FROM lead_scores AS l LEFT JOIN profiles AS p ON p.customer_id = l.customer_id
WHERE l.lead_category IS NOT NULL AND p.customer_segment IS NOT NULL AND p.best_first_option IS NOT NULL
