WITH counted AS (
    SELECT * FROM $equity_panel QUALIFY line_id = max(line_id) OVER (PARTITION BY fund_id, subclass_id, report_date)
), monthly AS (
    SELECT date_trunc('month', report_date)::DATE AS month, fund_id, round(sum(inflow - outflow), 2) AS net_flow
    FROM counted WHERE inflow - outflow IS NOT NULL
    GROUP BY month, fund_id
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY net_flow DESC, fund_id))::INT AS flow_rank, fund_id, net_flow
FROM monthly
QUALIFY flow_rank <= 10
