SELECT count(*) AS row_count, (SELECT count(*) FROM past_predictions) - count(*) AS skipped_rows,
       sqrt(avg((actual - predicted) ** 2)) AS rmse, avg(abs(actual - predicted)) AS mae
FROM $usable_predictions
