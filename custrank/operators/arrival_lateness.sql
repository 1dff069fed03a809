-- Feed lateness per event month.
SELECT strftime(transaction_date, '%Y-%m') AS period, count(*) AS rows,
       count(*) FILTER (WHERE transaction_date < TIMESTAMP '2025-07-01 00:00:00') AS late_rows,
       max(date_diff('microsecond', transaction_date, ingested_at) / 3600000000.0) AS max_delay_hours,
       count(DISTINCT transaction_id) AS distinct_ids
FROM txn_recent GROUP BY 1
