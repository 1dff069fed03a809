-- 0-100 percentile score of expected value (average rank of ties, half-even rounding) and class.
SELECT customer_id, predicted_cltv, predicted_propensity, expected_value, lead_score,
       CASE WHEN lead_score >= 70 THEN 'Hot' WHEN lead_score >= 30 THEN 'Medium' ELSE 'Cold' END AS lead_category
FROM (
    SELECT *,
           CAST(CASE WHEN (SELECT count(DISTINCT expected_value) FROM current_predictions) <= 1 THEN 50
                     ELSE round_even(100.0 * (rank() OVER (ORDER BY expected_value)
                                              + (count(*) OVER (PARTITION BY expected_value) - 1) / 2.0)
                                     / count(*) OVER (), 0) END AS INTEGER) AS lead_score
    FROM current_predictions
) AS ranked
