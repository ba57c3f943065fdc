-- One row of nulls keeps every feature in the result of an empty dataset.
WITH wide AS (SELECT * FROM $trimmed_dataset UNION ALL BY NAME SELECT NULL AS line_id),
stacked AS (SELECT * FROM $stacked_features WHERE feature <> 'flow_ratio'),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY feature ORDER BY value) + count(*) OVER (PARTITION BY feature, value) / 2 AS x,
           rank() OVER (PARTITION BY feature ORDER BY label) + count(*) OVER (PARTITION BY feature, label) / 2 AS y
    FROM stacked WHERE value IS NOT NULL
)
SELECT feature, count(value) AS row_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(value, label) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
FROM (SELECT DISTINCT feature FROM stacked) LEFT JOIN ranked USING (feature)
GROUP BY feature
