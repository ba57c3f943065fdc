SELECT * FROM $prepared_dataset
QUALIFY flow_ratio BETWEEN quantile_cont(flow_ratio, 0.01) OVER () AND quantile_cont(flow_ratio, 0.99) OVER ()
