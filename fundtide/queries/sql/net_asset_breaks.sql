WITH latest AS (
    SELECT * FROM $typed_panel QUALIFY line_id = max(line_id) OVER (PARTITION BY fund_id, subclass_id, report_date)
)
SELECT line_id, fund_id, subclass_id, report_date, lag(report_date) OVER w AS previous_date, net_assets,
       lag(net_assets) OVER w * (nav / nullif(lag(nav) OVER w, 0)) + (inflow - outflow) AS expected_net_assets,
       net_assets - expected_net_assets AS gap
FROM latest
WINDOW w AS (PARTITION BY fund_id, subclass_id ORDER BY report_date)
QUALIFY abs(gap) > 0.01 * greatest(abs(net_assets), abs(expected_net_assets))
