-- Scored customers per lead class.
SELECT lead_category, count(*) AS customers FROM lead_scores GROUP BY lead_category
