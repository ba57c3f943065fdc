WITH labelled AS (
    SELECT 'forward' AS variant, net_flow, flow_ratio FROM $prepared_dataset
    UNION ALL
    SELECT 'as_coded', net_flow, flow_ratio FROM $prepared_dataset_as_coded
), bounded AS (
    SELECT *, quantile_cont(flow_ratio, 0.01) OVER (PARTITION BY variant) AS lower_bound,
           quantile_cont(flow_ratio, 0.99) OVER (PARTITION BY variant) AS upper_bound,
           flow_ratio BETWEEN lower_bound AND upper_bound AND net_flow IS NOT NULL AS used
    FROM labelled
)
SELECT variant, count(flow_ratio) AS labelled_rows, count(*) FILTER (used) AS used_rows, lower_bound, upper_bound,
       avg(flow_ratio) FILTER (used) AS mean_label,
       CASE WHEN count(DISTINCT flow_ratio) FILTER (used) > 1 AND count(DISTINCT sign(net_flow)) FILTER (used) > 1
            THEN corr(flow_ratio, sign(net_flow)) FILTER (used) END AS same_day_correlation
FROM (VALUES ('forward'), ('as_coded')) variants(variant) LEFT JOIN bounded USING (variant)
GROUP BY variant, lower_bound, upper_bound
