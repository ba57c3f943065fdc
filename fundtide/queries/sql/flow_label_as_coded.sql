WITH unlabelled AS $typed_panel
SELECT line_id, fund_id, report_date, flow_sum, net_assets_lag, flow_ratio FROM $trailing_label
