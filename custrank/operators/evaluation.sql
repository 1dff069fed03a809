-- Labelled training rows with the rule-based predictions.
SELECT t.customer_id,
       t.future_revenue_12m AS actual_future_revenue_12m,
       t.converted_12m AS actual_converted_12m,
       p.predicted_cltv, p.predicted_propensity, p.expected_value
FROM training_features AS t
JOIN training_predictions AS p ON p.customer_id = t.customer_id
