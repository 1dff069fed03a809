-- Ordered reasons why a current customer's score may be unreliable.
SELECT customer_id,
       COALESCE(NULLIF(concat_ws('; ',
           CASE WHEN txn_count_365 = 0 THEN 'no_transactions_in_last_365d' END,
           CASE WHEN recency_days > 180 THEN 'stale_transaction_activity' END,
           CASE WHEN active_account_count = 0 THEN 'no_active_account' END,
           CASE WHEN annual_income IS NULL OR annual_income <= 0 THEN 'missing_income' END,
           CASE WHEN risk_score IS NULL THEN 'missing_risk_score' WHEN risk_score < 500 THEN 'low_risk_score' END
       ), ''), 'no_issue_detected') AS fallback_reasons
FROM scoring_features
