WITH kept AS (SELECT ret_63d AS x, flow_ratio FROM $prepared_dataset WHERE ret_63d IS NOT NULL)
SELECT * FROM $quintile_means
