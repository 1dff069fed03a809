-- Share of each value (null as 'missing') of each categorical feature over training rows.
SELECT column_name, value, count(*) / (SELECT count(*) FROM training_features) AS freq
FROM (
    UNPIVOT (
        SELECT COALESCE(gender, 'missing') AS gender, COALESCE(city, 'missing') AS city,
               COALESCE(state, 'missing') AS state, COALESCE(lead_source, 'missing') AS lead_source,
               COALESCE(occupation, 'missing') AS occupation, COALESCE(marital_status, 'missing') AS marital_status,
               COALESCE(customer_segment, 'missing') AS customer_segment,
               COALESCE(best_first_option, 'missing') AS best_first_option,
               COALESCE(best_second_option, 'missing') AS best_second_option,
               COALESCE(chosen_product, 'missing') AS chosen_product
        FROM training_features
    ) ON COLUMNS(*) INTO NAME column_name VALUE value
) AS long
GROUP BY column_name, value
