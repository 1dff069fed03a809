-- Whether the chosen product equals the first or second recommendation.
SELECT customer_id, COALESCE(chosen_product = best_first_option, false) AS matches_first,
       COALESCE(chosen_product = best_second_option, false) AS matches_second
FROM profiles
