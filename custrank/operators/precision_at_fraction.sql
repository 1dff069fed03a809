-- Conversion rate among the top k = max(1, floor(n f)) rows by expected value, ties by id.
SELECT f.fraction, CAST(GREATEST(1, floor(n.n * f.fraction)) AS BIGINT) AS k,
       avg(CAST(r.actual_converted_12m AS DOUBLE)) AS precision
FROM (VALUES (0.1), (0.2)) AS f(fraction)
CROSS JOIN (SELECT count(*) AS n FROM evaluation) AS n
JOIN (SELECT actual_converted_12m, row_number() OVER (ORDER BY expected_value DESC, customer_id) AS pos FROM evaluation) AS r
  ON r.pos <= GREATEST(1, floor(n.n * f.fraction))
GROUP BY f.fraction, n.n
