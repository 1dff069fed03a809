-- The latest delivery of each feed transaction against the history export.
WITH fed AS (
    SELECT * FROM txn_recent
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
held AS (
    SELECT transaction_id, customer_id, transaction_type, transaction_status, channel, narration,
           length(transaction_date) = 10 AS day_only,
           CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                THEN COALESCE(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(transaction_date, '%Y-%m-%d')) END AS transaction_date,
           CASE WHEN regexp_full_match(amount, '-?\d+(\.\d+)?') THEN TRY_CAST(amount AS DOUBLE) END AS amount
    FROM txn_history
    QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
),
compared AS (
    SELECT f.transaction_id, f.transaction_date AS fed_date, h.transaction_id IS NULL AS missing,
           list_filter([
               CASE WHEN f.customer_id IS DISTINCT FROM h.customer_id THEN 'customer_id' END,
               CASE WHEN date_trunc(CASE WHEN h.day_only THEN 'day' ELSE 'second' END, f.transaction_date)
                         IS DISTINCT FROM h.transaction_date THEN 'transaction_date' END,
               CASE WHEN f.amount IS DISTINCT FROM h.amount THEN 'amount' END,
               CASE WHEN f.transaction_type IS DISTINCT FROM h.transaction_type THEN 'transaction_type' END,
               CASE WHEN f.transaction_status IS DISTINCT FROM h.transaction_status THEN 'transaction_status' END,
               CASE WHEN f.channel IS DISTINCT FROM h.channel THEN 'channel' END,
               CASE WHEN f.narration IS DISTINCT FROM h.narration THEN 'narration' END
           ], lambda x: x IS NOT NULL) AS names
    FROM fed AS f
    LEFT JOIN held AS h ON h.transaction_id = f.transaction_id
),
clean_counts AS (SELECT transaction_id, count(*) AS clean_rows FROM transactions_clean GROUP BY transaction_id)
SELECT c.transaction_id,
       CASE WHEN missing THEN 'missing_in_history' WHEN len(names) > 0 THEN 'different' ELSE 'equal' END AS outcome,
       CASE WHEN missing THEN [] ELSE names END AS differing_columns,
       COALESCE(n.clean_rows, 0) AS clean_rows
FROM compared AS c
LEFT JOIN clean_counts AS n ON n.transaction_id = c.transaction_id
WHERE NOT missing OR fed_date < TIMESTAMP '2025-07-01 00:00:00'
