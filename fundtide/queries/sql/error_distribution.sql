WITH kept AS (
    SELECT x FROM (SELECT abs(actual - predicted) AS x FROM $usable_predictions)
    QUALIFY x <= quantile_cont(x, 0.99) OVER ()
)
SELECT * FROM $histogram
