SELECT month(report_date)::INT AS month_of_year,
       CASE WHEN is_quarter_end = 1 THEN 'quarter_end' WHEN is_month_end = 1 THEN 'month_end' ELSE 'other' END AS day_kind,
       count(*) AS row_count, avg(flow_ratio) AS mean_flow_ratio,
       sum(net_flow) / nullif(sum(net_assets_lag) FILTER (net_flow IS NOT NULL), 0) AS same_day_flow_rate
FROM $trimmed_dataset
GROUP BY month_of_year, day_kind
