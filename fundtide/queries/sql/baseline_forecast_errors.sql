WITH forecasts AS (
    SELECT split, flow_ratio, 0::DOUBLE AS zero, avg(flow_ratio) FILTER (split = 'train') OVER () AS train_mean,
           coalesce(lag(flow_ratio, 21) OVER (PARTITION BY fund_id ORDER BY report_date, line_id), train_mean) AS persistence
    FROM $split_dataset
), errors AS (
    SELECT baseline, forecast - flow_ratio AS error, split
    FROM forecasts UNPIVOT INCLUDE NULLS (forecast FOR baseline IN (zero, train_mean, persistence))
    WHERE split = 'test'
)
SELECT baseline, count(split) AS test_rows, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM (VALUES ('zero'), ('train_mean'), ('persistence')) baselines(baseline) LEFT JOIN errors USING (baseline)
GROUP BY baseline
