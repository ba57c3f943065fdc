WITH kept AS (
    SELECT ret_63d, vol_63d, flow_ratio FROM $prepared_dataset
    WHERE ret_63d IS NOT NULL AND vol_63d IS NOT NULL
    QUALIFY flow_ratio BETWEEN quantile_cont(flow_ratio, 0.01) OVER () AND quantile_cont(flow_ratio, 0.99) OVER ()
), edged AS (
    SELECT *, quantile_cont(ret_63d, [0.2, 0.4, 0.6, 0.8]) OVER () AS return_edges,
           quantile_cont(vol_63d, [0.2, 0.4, 0.6, 0.8]) OVER () AS volatility_edges
    FROM kept
), placed AS (
    SELECT flow_ratio, 5 * len(list_filter(return_edges, lambda e: e < ret_63d))
                       + len(list_filter(volatility_edges, lambda e: e < vol_63d)) AS cell
    FROM edged
)
SELECT 'Q' || (cell // 5 + 1) AS return_quintile, 'Q' || (cell % 5 + 1) AS volatility_quintile,
       count(flow_ratio) AS row_count, avg(flow_ratio) AS mean_flow_ratio
FROM range(25) cells(cell) LEFT JOIN placed USING (cell)
WHERE EXISTS (SELECT 1 FROM kept)
GROUP BY cell
