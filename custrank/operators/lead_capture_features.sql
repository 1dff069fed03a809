-- Activity of each lead in the 365 days up to midnight of the day it was captured, and its outcome.
SELECT p.customer_id, p.date_of_lead,
       COALESCE(sum(t.amount), 0.0) AS total_txn_amt_365,
       count(t.customer_id) AS txn_count_365,
       COALESCE(avg(t.amount), 0.0) AS avg_txn_amt_365,
       COALESCE(max(t.amount), 0.0) AS max_txn_amt_365,
       count(*) FILTER (WHERE lower(t.transaction_type) = 'credit') AS credit_txn_count_365,
       count(*) FILTER (WHERE lower(t.transaction_type) = 'debit') AS debit_txn_count_365,
       count(DISTINCT CAST(t.transaction_date AS DATE)) AS active_days_365,
       CAST(COALESCE(floor(epoch(CAST(p.date_of_lead AS TIMESTAMP) - max(t.transaction_date)) / 86400), 366) AS INT)
           AS recency_days,
       CAST(COALESCE(floor(epoch(CAST(p.date_of_lead AS TIMESTAMP) - min(t.transaction_date)) / 86400), 0) AS INT)
           AS tenure_days,
       p.converted_30d
FROM profiles AS p
LEFT JOIN transactions_clean AS t
  ON t.customer_id = p.customer_id
 AND t.transaction_date > CAST(p.date_of_lead AS TIMESTAMP) - INTERVAL 365 DAY
 AND t.transaction_date <= CAST(p.date_of_lead AS TIMESTAMP)
WHERE p.date_of_lead IS NOT NULL
GROUP BY p.customer_id, p.date_of_lead, p.converted_30d
