SELECT line_id, fund_id, report_date, age_days, is_month_end, is_quarter_end FROM $fund_features
