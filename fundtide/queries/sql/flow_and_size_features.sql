SELECT line_id, fund_id, report_date, net_flow, net_assets_change, change_ex_flow, log_net_assets FROM $fund_features
