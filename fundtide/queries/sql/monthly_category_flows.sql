WITH days AS (
    SELECT *, date_trunc('month', report_date)::DATE AS month,
           report_date = max(report_date) FILTER (net_assets IS NOT NULL) OVER (PARTITION BY fund_id, month) AS is_closing
    FROM $fund_day_totals
)
SELECT coalesce(c.category, '(none)') AS category, month, count(DISTINCT fund_id) AS fund_count,
       sum(inflow) AS inflow, sum(outflow) AS outflow, sum(net_flow) AS net_flow,
       sum(net_assets) FILTER (is_closing) AS closing_net_assets
FROM days LEFT JOIN $fund_categories c USING (fund_id)
GROUP BY 1, month
