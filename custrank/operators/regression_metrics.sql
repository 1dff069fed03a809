-- Error metrics of the value prediction against actual future revenue.
SELECT avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
       100.0 * avg(CASE WHEN abs(a) > 1e-9 THEN abs(a - p) / abs(a) END) AS mape,
       100.0 * avg(CASE WHEN abs(a) + abs(p) <> 0 THEN 2.0 * abs(a - p) / (abs(a) + abs(p)) END) AS smape,
       CASE WHEN count(DISTINCT a) >= 2 THEN 1.0 - sum((a - p) * (a - p)) / (var_pop(a) * count(a)) END AS r2,
       avg(a - p) AS forecast_bias
FROM (SELECT actual_future_revenue_12m AS a, predicted_cltv AS p FROM evaluation) AS e
