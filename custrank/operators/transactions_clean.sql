-- Typed, completed transactions with a customer and a valid date; copies kept.
SELECT transaction_id, customer_id, transaction_date, amount, transaction_type,
       transaction_status, channel, narration, source
FROM (
    SELECT transaction_id, customer_id,
           CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                THEN COALESCE(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(transaction_date, '%Y-%m-%d')) END AS transaction_date,
           COALESCE(CASE WHEN regexp_full_match(amount, '-?\d+(\.\d+)?') THEN TRY_CAST(amount AS DOUBLE) END, 0.0) AS amount,
           transaction_type, transaction_status, channel, narration, 'history' AS source
    FROM txn_history
    UNION ALL
    SELECT transaction_id, customer_id, CAST(transaction_date AS TIMESTAMP), COALESCE(amount, 0.0),
           transaction_type, transaction_status, channel, narration, 'recent'
    FROM txn_recent
) AS typed
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND lower(transaction_status) = 'completed'
