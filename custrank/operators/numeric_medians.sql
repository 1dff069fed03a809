-- Exact median and null presence of each numeric feature over training rows.
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, COALESCE(m.median, 0.0) AS median, c.has_nulls
FROM (
    SELECT position, column_name, has_nulls FROM (
        SELECT unnest(range(19)) AS position,
               unnest(['total_txn_amt_365', 'txn_count_365', 'avg_txn_amt_365', 'max_txn_amt_365',
                       'credit_txn_count_365', 'debit_txn_count_365', 'active_days_365', 'recency_days',
                       'tenure_days', 'account_count', 'active_account_count', 'dormant_account_count',
                       'closed_account_count', 'total_balance', 'avg_balance', 'annual_income', 'risk_score',
                       'age', 'lead_age_days']) AS column_name,
               unnest([count(*) > count(total_txn_amt_365), count(*) > count(txn_count_365),
                       count(*) > count(avg_txn_amt_365), count(*) > count(max_txn_amt_365),
                       count(*) > count(credit_txn_count_365), count(*) > count(debit_txn_count_365),
                       count(*) > count(active_days_365), count(*) > count(recency_days),
                       count(*) > count(tenure_days), count(*) > count(account_count),
                       count(*) > count(active_account_count), count(*) > count(dormant_account_count),
                       count(*) > count(closed_account_count), count(*) > count(total_balance),
                       count(*) > count(avg_balance), count(*) > count(annual_income),
                       count(*) > count(risk_score), count(*) > count(age), count(*) > count(lead_age_days)]) AS has_nulls
        FROM training_features
    ) AS n
) AS c
LEFT JOIN (
    SELECT column_name, median(value) AS median FROM (
        UNPIVOT (
            SELECT CAST(total_txn_amt_365 AS DOUBLE) AS total_txn_amt_365, CAST(txn_count_365 AS DOUBLE) AS txn_count_365,
                   CAST(avg_txn_amt_365 AS DOUBLE) AS avg_txn_amt_365, CAST(max_txn_amt_365 AS DOUBLE) AS max_txn_amt_365,
                   CAST(credit_txn_count_365 AS DOUBLE) AS credit_txn_count_365,
                   CAST(debit_txn_count_365 AS DOUBLE) AS debit_txn_count_365,
                   CAST(active_days_365 AS DOUBLE) AS active_days_365, CAST(recency_days AS DOUBLE) AS recency_days,
                   CAST(tenure_days AS DOUBLE) AS tenure_days, CAST(account_count AS DOUBLE) AS account_count,
                   CAST(active_account_count AS DOUBLE) AS active_account_count,
                   CAST(dormant_account_count AS DOUBLE) AS dormant_account_count,
                   CAST(closed_account_count AS DOUBLE) AS closed_account_count,
                   CAST(total_balance AS DOUBLE) AS total_balance, CAST(avg_balance AS DOUBLE) AS avg_balance,
                   CAST(annual_income AS DOUBLE) AS annual_income, CAST(risk_score AS DOUBLE) AS risk_score,
                   CAST(age AS DOUBLE) AS age, CAST(lead_age_days AS DOUBLE) AS lead_age_days
            FROM training_features
        ) ON COLUMNS(*) INTO NAME column_name VALUE value
    ) AS long GROUP BY column_name
) AS m ON m.column_name = c.column_name
