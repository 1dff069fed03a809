-- Ids on more than one profile row.
SELECT customer_id, count(*) AS copies, count(DISTINCT to_json(customer_profiles)) = 1 AS identical
FROM customer_profiles GROUP BY customer_id HAVING count(*) > 1
