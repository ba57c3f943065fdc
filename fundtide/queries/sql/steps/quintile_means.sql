-- Mean label per quintile of column x of the enclosing statement's table "kept".
WITH edged AS (SELECT *, quantile_cont(x, [0.2, 0.4, 0.6, 0.8]) OVER () AS edges FROM kept)
SELECT 'Q' || q AS quintile, count(x) AS row_count, avg(flow_ratio) AS mean_flow_ratio
FROM range(1, 6) AS quintiles(q) LEFT JOIN edged ON q = 1 + len(list_filter(edges, lambda e: e < x))
WHERE EXISTS (SELECT 1 FROM kept)
GROUP BY q
