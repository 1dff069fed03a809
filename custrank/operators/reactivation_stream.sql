-- Transactions of the recent feed that follow more than 180 quiet days of the same customer.
WITH moments AS (
    SELECT customer_id, transaction_date, bool_or(source = 'recent') AS fed
    FROM transactions_clean
    GROUP BY customer_id, transaction_date
),
neighbours AS (
    SELECT *, lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS previous_txn
    FROM moments
)
SELECT
    customer_id,
    transaction_date AS reactivated_at,
    previous_txn,
    CAST((epoch_us(transaction_date) - epoch_us(previous_txn)) // 86400000000 AS INTEGER) AS gap_days
FROM neighbours
WHERE fed AND epoch_us(transaction_date) - epoch_us(previous_txn) >= 181 * 86400000000
