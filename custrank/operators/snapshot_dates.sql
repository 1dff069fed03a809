-- Scoring snapshot = day of the latest cleaned transaction; training snapshot a lookback earlier.
SELECT CAST(max(transaction_date) AS DATE) AS scoring_snapshot,
       CAST(CAST(max(transaction_date) AS DATE) - INTERVAL 365 DAY AS DATE) AS training_snapshot,
       CAST(365 AS INTEGER) AS lookback_days,
       CAST(365 AS INTEGER) AS horizon_days
FROM transactions_clean
