-- Prediction quality within every value (null as 'missing') of each categorical feature.
WITH classed AS (
    SELECT *, CASE WHEN (SELECT count(DISTINCT expected_value) FROM evaluation) <= 1 THEN 50
                   ELSE round_even(100.0 * (rank() OVER (ORDER BY expected_value)
                                            + (count(*) OVER (PARTITION BY expected_value) - 1) / 2.0)
                                   / count(*) OVER (), 0) END >= 70 AS hot
    FROM evaluation
),
grouped AS (
    UNPIVOT (
        SELECT customer_id, COALESCE(gender, 'missing') AS gender, COALESCE(city, 'missing') AS city,
               COALESCE(state, 'missing') AS state, COALESCE(lead_source, 'missing') AS lead_source,
               COALESCE(occupation, 'missing') AS occupation, COALESCE(marital_status, 'missing') AS marital_status,
               COALESCE(customer_segment, 'missing') AS customer_segment,
               COALESCE(best_first_option, 'missing') AS best_first_option,
               COALESCE(best_second_option, 'missing') AS best_second_option,
               COALESCE(chosen_product, 'missing') AS chosen_product
        FROM training_features
    ) ON COLUMNS(* EXCLUDE customer_id) INTO NAME column_name VALUE value
),
ranked AS (
    SELECT g.column_name, g.value, c.*,
           rank() OVER (PARTITION BY g.column_name, g.value ORDER BY predicted_propensity)
           + (count(*) OVER (PARTITION BY g.column_name, g.value, predicted_propensity) - 1) / 2.0 AS place
    FROM grouped AS g
    JOIN classed AS c ON c.customer_id = g.customer_id
)
SELECT column_name, value, count(*) AS customers, avg(actual_converted_12m) AS conversion_rate,
       avg(predicted_propensity) AS mean_propensity,
       CASE WHEN min(actual_converted_12m) < max(actual_converted_12m)
            THEN (sum(place * actual_converted_12m) - sum(actual_converted_12m) * (sum(actual_converted_12m) + 1) / 2)
                 / (sum(actual_converted_12m) * (count(*) - sum(actual_converted_12m))) END AS auc,
       avg(abs(actual_future_revenue_12m - predicted_cltv)) AS mae,
       avg(actual_future_revenue_12m - predicted_cltv) AS forecast_bias,
       avg(hot::INTEGER) AS hot_share
FROM ranked
GROUP BY column_name, value
