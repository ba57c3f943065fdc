-- The enclosing statement's table "unlabelled" with the label that ends one row ahead.
SELECT * EXCLUDE (flows, net_assets_lag, row_no),
       CASE WHEN list_count(flows) = 21 AND row_no > 20 THEN list_sum(flows) END AS flow_sum,
       net_assets_lag,
       flow_sum / nullif(net_assets_lag, 0) AS flow_ratio
FROM (
    SELECT *, list(inflow - outflow) OVER (w ROWS BETWEEN 19 PRECEDING AND 1 FOLLOWING) AS flows,
           lag(net_assets) OVER w AS net_assets_lag,
           row_number() OVER w AS row_no
    FROM unlabelled
    WINDOW w AS (PARTITION BY fund_id ORDER BY report_date, line_id)
)
