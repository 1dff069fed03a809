-- The eight riskiest customers.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY risk_score_composite DESC, expected_value DESC, customer_id) AS INTEGER) AS position, *
    FROM risk_signals
) AS ranked WHERE position <= 8
