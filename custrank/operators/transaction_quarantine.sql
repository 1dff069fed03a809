-- Rejected transaction rows with the first cleaning rule they fail.
SELECT transaction_id, customer_id, source,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN transaction_date IS NULL THEN 'bad_date'
            ELSE 'not_completed' END AS reason,
       amount_unparsable
FROM (
    SELECT transaction_id, customer_id, transaction_status, 'history' AS source,
           CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                THEN COALESCE(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(transaction_date, '%Y-%m-%d')) END AS transaction_date,
           NOT COALESCE(regexp_full_match(amount, '-?\d+(\.\d+)?'), false) AS amount_unparsable
    FROM txn_history
    UNION ALL
    SELECT transaction_id, customer_id, transaction_status, 'recent', CAST(transaction_date AS TIMESTAMP), false
    FROM txn_recent
) AS typed
WHERE customer_id IS NULL OR transaction_date IS NULL OR COALESCE(lower(transaction_status) = 'completed', false) = false
