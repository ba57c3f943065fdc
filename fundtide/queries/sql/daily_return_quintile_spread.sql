WITH funds AS (
    SELECT report_date, ret_63d, flow_ratio FROM $prepared_dataset
    WHERE ret_63d IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY fund_id, report_date)
), placed AS (
    SELECT *, ret_63d <= quantile_cont(ret_63d, 0.2) OVER (PARTITION BY report_date) AS is_bottom,
           ret_63d > quantile_cont(ret_63d, 0.8) OVER (PARTITION BY report_date) AS is_top
    FROM funds
)
SELECT report_date, count(*) AS fund_count,
       count(*) FILTER (is_bottom) AS bottom_count, count(*) FILTER (is_top) AS top_count,
       avg(flow_ratio) FILTER (is_bottom) AS bottom_mean, avg(flow_ratio) FILTER (is_top) AS top_mean,
       top_mean - bottom_mean AS spread
FROM placed
GROUP BY report_date
