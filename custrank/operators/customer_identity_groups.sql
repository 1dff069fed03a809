-- Customers connected by shared emails or phone numbers, named by the least customer_id.
WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, 'email:' || lower(trim(email)) AS contact
    FROM customer_profiles WHERE regexp_matches(trim(email), '.@.', 's')
    UNION
    SELECT DISTINCT customer_id, 'phone:' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM customer_profiles WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
), connected AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM customer_profiles
    UNION
    SELECT c.customer_id, b.customer_id
    FROM connected AS c JOIN contacts AS a ON a.customer_id = c.other JOIN contacts AS b ON b.contact = a.contact
), grouped AS (
    SELECT customer_id, min(other) AS group_id FROM connected GROUP BY customer_id
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
