-- Model input from the enclosing statement's table "kept", with medians of the rows that are "fitted".
SELECT line_id, fund_id, report_date, fitted, flow_ratio, sign(flow_ratio) * ln(1 + abs(flow_ratio)) AS target,
       coalesce(total_assets, median(total_assets::DOUBLE) FILTER (fitted) OVER ()) AS total_assets,
       coalesce(nav, median(nav::DOUBLE) FILTER (fitted) OVER ()) AS nav,
       coalesce(net_assets, median(net_assets::DOUBLE) FILTER (fitted) OVER ()) AS net_assets,
       coalesce(inflow, median(inflow::DOUBLE) FILTER (fitted) OVER ()) AS inflow,
       coalesce(outflow, median(outflow::DOUBLE) FILTER (fitted) OVER ()) AS outflow,
       coalesce(holders, median(holders::DOUBLE) FILTER (fitted) OVER ()) AS holders,
       coalesce(net_flow, median(net_flow::DOUBLE) FILTER (fitted) OVER ()) AS net_flow,
       coalesce(ret_1d, median(ret_1d::DOUBLE) FILTER (fitted) OVER ()) AS ret_1d,
       coalesce(ret_21d, median(ret_21d::DOUBLE) FILTER (fitted) OVER ()) AS ret_21d,
       coalesce(ret_63d, median(ret_63d::DOUBLE) FILTER (fitted) OVER ()) AS ret_63d,
       coalesce(ret_126d, median(ret_126d::DOUBLE) FILTER (fitted) OVER ()) AS ret_126d,
       coalesce(vol_21d, median(vol_21d::DOUBLE) FILTER (fitted) OVER ()) AS vol_21d,
       coalesce(vol_63d, median(vol_63d::DOUBLE) FILTER (fitted) OVER ()) AS vol_63d,
       coalesce(drawdown_63d, median(drawdown_63d::DOUBLE) FILTER (fitted) OVER ()) AS drawdown_63d,
       coalesce(drawdown_126d, median(drawdown_126d::DOUBLE) FILTER (fitted) OVER ()) AS drawdown_126d,
       coalesce(zscore_ret_21d, median(zscore_ret_21d::DOUBLE) FILTER (fitted) OVER ()) AS zscore_ret_21d,
       coalesce(log_net_assets, median(log_net_assets::DOUBLE) FILTER (fitted) OVER ()) AS log_net_assets,
       coalesce(net_assets_change, median(net_assets_change::DOUBLE) FILTER (fitted) OVER ()) AS net_assets_change,
       coalesce(change_ex_flow, median(change_ex_flow::DOUBLE) FILTER (fitted) OVER ()) AS change_ex_flow,
       coalesce(age_days, median(age_days::DOUBLE) FILTER (fitted) OVER ()) AS age_days,
       coalesce(is_month_end, median(is_month_end::DOUBLE) FILTER (fitted) OVER ()) AS is_month_end,
       coalesce(is_quarter_end, median(is_quarter_end::DOUBLE) FILTER (fitted) OVER ()) AS is_quarter_end
FROM kept
