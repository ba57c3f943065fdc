SELECT line_id, fund_id, report_date, vol_21d, vol_63d FROM $fund_features
