SELECT fund_id, count(*) AS row_count,
       CASE WHEN count(DISTINCT ret_63d) > 1 THEN regr_slope(flow_ratio, ret_63d) END AS slope,
       CASE WHEN count(DISTINCT ret_63d) > 1 THEN regr_intercept(flow_ratio, ret_63d) END AS intercept,
       CASE WHEN count(DISTINCT ret_63d) > 1 AND count(DISTINCT flow_ratio) > 1
            THEN corr(flow_ratio, ret_63d) END AS correlation
FROM $trimmed_dataset
WHERE ret_63d IS NOT NULL
GROUP BY fund_id
