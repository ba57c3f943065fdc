WITH periods AS (
    SELECT *, [fund_id, coalesce(subclass_id, '')] AS series
    FROM $typed_panel
    QUALIFY line_id = max(line_id) OVER (PARTITION BY fund_id, subclass_id, report_date)
)
SELECT line_id, fund_id, subclass_id, report_date,
       * EXCLUDE (line_id, fund_type, fund_id_raw, subclass_id, report_date,
                  total_assets, nav, net_assets, inflow, outflow, holders, fund_id)
FROM $series_features
