WITH kept AS (
    SELECT vol_63d AS x, flow_ratio FROM $prepared_dataset
    WHERE vol_63d IS NOT NULL
    QUALIFY flow_ratio BETWEEN quantile_cont(flow_ratio, 0.01) OVER () AND quantile_cont(flow_ratio, 0.99) OVER ()
)
SELECT * FROM $quintile_means
