-- Per-customer account counts by status and balance totals over the export as it is.
SELECT customer_id,
       count(account_id) AS account_count,
       count(*) FILTER (WHERE lower(account_status) = 'active') AS active_account_count,
       count(*) FILTER (WHERE lower(account_status) = 'dormant') AS dormant_account_count,
       count(*) FILTER (WHERE lower(account_status) = 'closed') AS closed_account_count,
       sum(COALESCE(balance, 0.0)) AS total_balance,
       avg(COALESCE(balance, 0.0)) AS avg_balance
FROM account_master
WHERE customer_id IS NOT NULL
GROUP BY customer_id
