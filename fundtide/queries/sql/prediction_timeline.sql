WITH daily AS (
    SELECT report_date, count(*) AS row_count, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted
    FROM $usable_predictions WHERE report_date IS NOT NULL
    GROUP BY report_date
)
SELECT *, (lag(mean_actual, 2) OVER w + lag(mean_actual) OVER w + mean_actual) / 3 AS smooth_actual,
       (lag(mean_predicted, 2) OVER w + lag(mean_predicted) OVER w + mean_predicted) / 3 AS smooth_predicted
FROM daily
WINDOW w AS (ORDER BY report_date)
