WITH edged AS (
    SELECT *, quantile_cont(predicted, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) OVER () AS edges
    FROM $usable_predictions
)
SELECT (1 + len(list_filter(edges, lambda e: e < predicted)))::INT AS decile, count(*) AS row_count,
       avg(predicted) AS mean_predicted, avg(actual) AS mean_actual,
       avg((sign(actual) = sign(predicted))::DOUBLE) AS direction_hit_rate
FROM edged
GROUP BY decile
