-- Faulty rows of both raw transaction exports by month.
SELECT source, COALESCE(strftime(moment, '%Y-%m'), 'undated') AS period, count(*) AS "rows",
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM customer_profiles)) AS unknown_customer,
       count(*) FILTER (WHERE unusable) AS unusable_amount,
       count(*) FILTER (WHERE COALESCE(lower(transaction_status), '') <> 'completed') AS not_completed,
       count(*) - count(DISTINCT transaction_id) AS repeated_rows
FROM (
    SELECT 'history' AS source, transaction_id, customer_id, transaction_status,
           CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                THEN COALESCE(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(transaction_date, '%Y-%m-%d')) END AS moment,
           NOT COALESCE(regexp_full_match(amount, '-?\d+(\.\d+)?'), false) AS unusable
    FROM txn_history
    UNION ALL
    SELECT 'recent', transaction_id, customer_id, transaction_status, transaction_date, amount IS NULL FROM txn_recent
) AS r
GROUP BY source, period
