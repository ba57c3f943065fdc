WITH totals AS $fund_day_totals,
calendar AS (
    SELECT report_date, lead(report_date, 21) OVER (ORDER BY report_date) AS horizon_end
    FROM (SELECT DISTINCT report_date FROM totals)
), days AS (
    SELECT fund_id, report_date, horizon_end, max(report_date) OVER (PARTITION BY fund_id) AS last_date,
           lag(net_assets) OVER (PARTITION BY fund_id ORDER BY report_date) AS net_assets_lag
    FROM totals JOIN calendar USING (report_date)
)
SELECT d.fund_id, d.report_date, horizon_end,
       CASE WHEN horizon_end IS NOT NULL THEN count(later.net_flow) END AS days_reported,
       CASE WHEN last_date >= horizon_end THEN sum(later.net_flow) END AS flow_sum,
       net_assets_lag, flow_sum / nullif(net_assets_lag, 0) AS flow_ratio
FROM days d
LEFT JOIN totals later
       ON later.fund_id = d.fund_id AND later.report_date > d.report_date AND later.report_date <= horizon_end
GROUP BY d.fund_id, d.report_date, horizon_end, last_date, net_assets_lag
