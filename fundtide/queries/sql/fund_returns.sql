SELECT line_id, fund_id, report_date, ret_1d, ret_21d, ret_63d, ret_126d FROM $fund_features
