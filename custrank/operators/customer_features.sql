-- Feature table at S = snapshot_dates.{snapshot}: distinct profiles left-joined to activity,
-- accounts and (for training) labels.
SELECT p.customer_id, p.first_name, p.last_name, p.email, p.phone, p.postal_code, p.dob, p.gender, p.city,
       p.state, p.lead_source, p.occupation, p.marital_status, p.customer_segment, p.best_first_option,
       p.best_second_option, p.chosen_product, p.annual_income, p.risk_score, p.date_of_lead, p.converted_30d,
       COALESCE(a.total_txn_amt_365, 0.0) AS total_txn_amt_365,
       COALESCE(a.txn_count_365, 0) AS txn_count_365,
       COALESCE(a.avg_txn_amt_365, 0.0) AS avg_txn_amt_365,
       COALESCE(a.max_txn_amt_365, 0.0) AS max_txn_amt_365,
       COALESCE(a.credit_txn_count_365, 0) AS credit_txn_count_365,
       COALESCE(a.debit_txn_count_365, 0) AS debit_txn_count_365,
       COALESCE(a.active_days_365, 0) AS active_days_365,
       a.first_txn, a.last_txn,
       COALESCE(c.account_count, 0) AS account_count,
       COALESCE(c.active_account_count, 0) AS active_account_count,
       COALESCE(c.dormant_account_count, 0) AS dormant_account_count,
       COALESCE(c.closed_account_count, 0) AS closed_account_count,
       COALESCE(c.total_balance, 0.0) AS total_balance,
       COALESCE(c.avg_balance, 0.0) AS avg_balance,
       CAST(COALESCE(floor(date_diff('microsecond', a.last_txn, CAST(s.{snapshot} AS TIMESTAMP)) / 86400000000.0), 366) AS INTEGER) AS recency_days,
       CAST(COALESCE(floor(date_diff('microsecond', a.first_txn, CAST(s.{snapshot} AS TIMESTAMP)) / 86400000000.0), 0) AS INTEGER) AS tenure_days,
       CAST(floor(date_diff('day', p.dob, s.{snapshot}) / 365.0) AS DOUBLE) AS age,
       CAST(CASE WHEN date_diff('day', p.date_of_lead, s.{snapshot}) < 0 THEN 0
                 ELSE date_diff('day', p.date_of_lead, s.{snapshot}) END AS INTEGER) AS lead_age_days,
       {label_columns}
       strftime(s.{snapshot}, '%Y-%m-%d') AS snapshot_date,
       CAST({window_days} AS INTEGER) AS target_window_days
FROM profiles AS p
CROSS JOIN snapshot_dates AS s
LEFT JOIN {activity} AS a ON a.customer_id = p.customer_id
LEFT JOIN account_features AS c ON c.customer_id = p.customer_id
{label_join}
