-- Ten most frequent primary products among the default-filtered leads.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, p.best_first_option) AS INTEGER) AS position,
           p.best_first_option AS product, count(*) AS leads
    FROM lead_scores AS l LEFT JOIN profiles AS p ON p.customer_id = l.customer_id
    WHERE l.lead_category IS NOT NULL AND p.customer_segment IS NOT NULL AND p.best_first_option IS NOT NULL
    GROUP BY p.best_first_option
) AS ranked WHERE position <= 10
