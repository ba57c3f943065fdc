-- One row of nulls keeps every feature in the result of an empty dataset.
WITH wide AS (SELECT * FROM $prepared_dataset UNION ALL BY NAME SELECT NULL AS line_id)
SELECT feature, count(value) AS value_count, count(*) - count(value) - 1 AS null_count, min(value) AS min_value,
       quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.99) AS p99,
       max(value) AS max_value
FROM $stacked_features
GROUP BY feature
