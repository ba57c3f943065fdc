SELECT line_id, fund_id, report_date, ret_21d, count(ret_21d) OVER w AS history_rows,
       CASE WHEN min(ret_21d) OVER w < max(ret_21d) OVER w
            THEN (ret_21d - avg(ret_21d) OVER w) / stddev_samp(ret_21d) OVER w END AS zscore_to_date
FROM $fund_features
WINDOW w AS (PARTITION BY fund_id ORDER BY report_date, line_id)
