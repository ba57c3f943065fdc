SELECT fund_id, line_id, report_date, nav, ret_1d, ret_21d, ret_63d, ret_126d, vol_21d, vol_63d,
       drawdown_63d, drawdown_126d, age_days, count(*) OVER (PARTITION BY fund_id) AS row_count
FROM $fund_features
QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY report_date DESC, line_id DESC) = 1
