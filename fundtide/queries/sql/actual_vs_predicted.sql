WITH kept AS (
    SELECT actual, predicted FROM $usable_predictions
    QUALIFY actual BETWEEN quantile_cont(actual, 0.01) OVER () AND quantile_cont(actual, 0.99) OVER ()
)
SELECT *, min(least(actual, predicted)) OVER () AS axis_min, max(greatest(actual, predicted)) OVER () AS axis_max
FROM kept
