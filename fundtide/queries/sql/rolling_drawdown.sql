SELECT line_id, fund_id, report_date, drawdown_63d, drawdown_126d FROM $fund_features
