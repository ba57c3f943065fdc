SELECT coalesce(c.category, '(none)') AS category, count(*) AS row_count, count(DISTINCT fund_id) AS fund_count,
       avg(predicted - actual) AS bias, avg(abs(predicted - actual)) AS mae,
       sqrt(avg((predicted - actual) ** 2)) AS rmse
FROM $usable_predictions LEFT JOIN $fund_categories c USING (fund_id)
GROUP BY 1
