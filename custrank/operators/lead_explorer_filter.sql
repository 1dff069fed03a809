-- Scored leads with profile details, default filter (all non-null values).
SELECT l.customer_id, l.lead_score, l.lead_category, l.expected_value, l.predicted_cltv, l.predicted_propensity,
       p.customer_segment, p.best_first_option, p.chosen_product, p.city
FROM lead_scores AS l LEFT JOIN profiles AS p ON p.customer_id = l.customer_id
WHERE l.lead_category IS NOT NULL AND p.customer_segment IS NOT NULL AND p.best_first_option IS NOT NULL
  AND l.lead_score IS NOT NULL
