SELECT line_id, fund_id, report_date, ret_21d, zscore_ret_21d FROM $fund_features
