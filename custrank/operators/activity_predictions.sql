-- Rule-based predictions per {features} row: value = spend when positive, propensity = days / (days + 2).
SELECT customer_id,
       CASE WHEN total_txn_amt_365 > 0 THEN total_txn_amt_365 ELSE 0.0 END AS predicted_cltv,
       active_days_365 / (active_days_365 + 2.0) AS predicted_propensity,
       (CASE WHEN total_txn_amt_365 > 0 THEN total_txn_amt_365 ELSE 0.0 END)
           * (active_days_365 / (active_days_365 + 2.0)) AS expected_value
FROM {features}
