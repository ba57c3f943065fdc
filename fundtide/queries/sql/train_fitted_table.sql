WITH marked AS (
    SELECT *, row_number() OVER (ORDER BY report_date, fund_id, line_id) <= floor(0.8 * count(*) OVER ()) AS fitted
    FROM $prepared_dataset
), kept AS (
    SELECT * FROM marked
    WHERE NOT fitted OR flow_ratio BETWEEN (SELECT quantile_cont(flow_ratio, 0.01) FROM marked WHERE fitted)
                                       AND (SELECT quantile_cont(flow_ratio, 0.99) FROM marked WHERE fitted)
)
SELECT line_id, fund_id, report_date, if(fitted, 'train', 'test') AS split,
       * EXCLUDE (line_id, fund_id, report_date, fitted)
FROM $filled_features
