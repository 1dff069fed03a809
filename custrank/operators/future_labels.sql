-- Per-customer revenue in (S, S + 365 days] and conversion (revenue > 0), S = snapshot_dates.{snapshot}.
SELECT t.customer_id,
       sum(t.amount) AS future_revenue_12m,
       CAST(sum(t.amount) > 0 AS INTEGER) AS converted_12m
FROM transactions_clean AS t, snapshot_dates AS s
WHERE t.transaction_date > CAST(s.{snapshot} AS TIMESTAMP)
  AND t.transaction_date <= CAST(s.{snapshot} AS TIMESTAMP) + INTERVAL 365 DAY
GROUP BY t.customer_id
