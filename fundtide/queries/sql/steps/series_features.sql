-- The 16 features of the enclosing statement's table "periods", per value of its column "series".
WITH filled AS (
    SELECT *, last_value(nav IGNORE NULLS) OVER (PARTITION BY series ORDER BY report_date, line_id) AS known_nav
    FROM periods
), returns AS (
    SELECT *,
           known_nav / nullif(lag(known_nav, 1) OVER w, 0) - 1 AS ret_1d,
           known_nav / nullif(lag(known_nav, 21) OVER w, 0) - 1 AS ret_21d,
           known_nav / nullif(lag(known_nav, 63) OVER w, 0) - 1 AS ret_63d,
           known_nav / nullif(lag(known_nav, 126) OVER w, 0) - 1 AS ret_126d
    FROM filled
    WINDOW w AS (PARTITION BY series ORDER BY report_date, line_id)
)
SELECT line_id, fund_type, fund_id_raw, subclass_id, report_date,
       total_assets, nav, net_assets, inflow, outflow, holders, fund_id,
       inflow - outflow AS net_flow, ret_1d, ret_21d, ret_63d, ret_126d,
       CASE WHEN count(ret_1d) OVER w21 = 21 THEN stddev_samp(ret_1d) OVER w21 END AS vol_21d,
       CASE WHEN count(ret_1d) OVER w63 = 63 THEN stddev_samp(ret_1d) OVER w63 END AS vol_63d,
       CASE WHEN count(nav) OVER w63 = 63
            THEN (nav - max(nav) OVER w63) / nullif(max(nav) OVER w63, 0) END AS drawdown_63d,
       CASE WHEN count(nav) OVER w126 = 126
            THEN (nav - max(nav) OVER w126) / nullif(max(nav) OVER w126, 0) END AS drawdown_126d,
       CASE WHEN min(ret_21d) OVER whole < max(ret_21d) OVER whole
            THEN (ret_21d - avg(ret_21d) OVER whole) / stddev_samp(ret_21d) OVER whole END AS zscore_ret_21d,
       ln(CASE WHEN net_assets > 0 THEN net_assets END) AS log_net_assets,
       net_assets - lag(net_assets) OVER w AS net_assets_change,
       (net_assets - lag(net_assets) OVER w) - (inflow - outflow) AS change_ex_flow,
       date_diff('day', min(report_date) OVER whole, report_date) AS age_days,
       (report_date = last_day(report_date))::INT AS is_month_end,
       (strftime(report_date, '%m-%d') IN ('03-31', '06-30', '09-30', '12-31'))::INT AS is_quarter_end
FROM returns
WINDOW whole AS (PARTITION BY series),
       w AS (PARTITION BY series ORDER BY report_date, line_id),
       w21 AS (PARTITION BY series ORDER BY report_date, line_id ROWS 20 PRECEDING),
       w63 AS (PARTITION BY series ORDER BY report_date, line_id ROWS 62 PRECEDING),
       w126 AS (PARTITION BY series ORDER BY report_date, line_id ROWS 125 PRECEDING)
