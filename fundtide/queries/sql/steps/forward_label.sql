-- The enclosing statement's table "unlabelled" with the forward label. Flows are added in row order.
SELECT * EXCLUDE (flows, net_assets_lag),
       CASE WHEN list_count(flows) = 21 THEN list_sum(flows) END AS flow_sum,
       net_assets_lag,
       flow_sum / nullif(net_assets_lag, 0) AS flow_ratio
FROM (
    SELECT *, list(inflow - outflow) OVER (w ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING) AS flows,
           lag(net_assets) OVER w AS net_assets_lag
    FROM unlabelled
    WINDOW w AS (PARTITION BY fund_id ORDER BY report_date, line_id)
)
