-- Scores and classes of the current and the year-earlier ranking, and the movement between them.
SELECT c.customer_id, p.lead_score AS previous_score, c.lead_score AS current_score,
       p.lead_category AS previous_category, c.lead_category AS current_category,
       CASE WHEN p.expected_value = 0 AND c.expected_value = 0 THEN 'inactive'
            WHEN c.lead_category = p.lead_category THEN 'same'
            WHEN c.lead_category = 'Hot' OR p.lead_category = 'Cold' THEN 'up'
            ELSE 'down' END AS movement
FROM lead_scores AS c
LEFT JOIN previous_scores AS p ON p.customer_id = c.customer_id
