-- Dataset counts for the methodology page.
SELECT (SELECT count(*) FROM training_features) AS training_rows,
       (SELECT count(*) FROM training_features WHERE converted_12m = 1) AS training_positives,
       (SELECT count(*) FROM scoring_features) AS scoring_rows,
       ['future_revenue_12m', 'converted_12m', 'converted_30d', 'customer_id', 'first_name', 'last_name', 'email',
        'phone', 'dob', 'postal_code', 'first_txn', 'last_txn', 'date_of_lead', 'snapshot_date'] AS excluded_columns
