-- Activity and value of customers by the month of their first transaction.
WITH firsts AS (
    SELECT customer_id, date_trunc('month', min(transaction_date)) AS first_month
    FROM transactions_clean GROUP BY customer_id
), sizes AS (
    SELECT first_month, count(*) AS customers FROM firsts GROUP BY first_month
), months AS (
    SELECT f.first_month, date_trunc('month', t.transaction_date) AS month,
           count(DISTINCT t.customer_id) AS active_customers, sum(t.amount) AS amount
    FROM transactions_clean AS t JOIN firsts AS f ON f.customer_id = t.customer_id
    GROUP BY ALL
)
SELECT strftime(m.first_month, '%Y-%m') AS cohort,
       CAST(date_diff('month', m.first_month, m.month) AS INT) AS months_since,
       s.customers, m.active_customers, m.amount,
       sum(m.amount) OVER (PARTITION BY m.first_month ORDER BY m.month) / s.customers AS value_per_customer
FROM months AS m JOIN sizes AS s ON s.first_month = m.first_month
