-- Per-customer activity in (S - 365 days, S], S = snapshot_dates.{snapshot} at midnight.
SELECT t.customer_id,
       sum(t.amount) AS total_txn_amt_365,
       count(*) AS txn_count_365,
       avg(t.amount) AS avg_txn_amt_365,
       max(t.amount) AS max_txn_amt_365,
       count(*) FILTER (WHERE lower(t.transaction_type) = 'credit') AS credit_txn_count_365,
       count(*) FILTER (WHERE lower(t.transaction_type) = 'debit') AS debit_txn_count_365,
       count(DISTINCT CAST(t.transaction_date AS DATE)) AS active_days_365,
       min(t.transaction_date) AS first_txn,
       max(t.transaction_date) AS last_txn
FROM transactions_clean AS t, snapshot_dates AS s
WHERE t.transaction_date > CAST(s.{snapshot} AS TIMESTAMP) - INTERVAL 365 DAY
  AND t.transaction_date <= CAST(s.{snapshot} AS TIMESTAMP)
GROUP BY t.customer_id
