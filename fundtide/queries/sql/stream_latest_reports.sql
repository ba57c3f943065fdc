SELECT fund_id, coalesce(p.subclass_id, '') AS subclass_id, report_date, line_id,
       total_assets, nav, net_assets, inflow, outflow, holders, count(*) OVER report AS filings
FROM $typed_panel p
WINDOW report AS (PARTITION BY fund_id, p.subclass_id, report_date)
QUALIFY line_id = max(line_id) OVER report
