SELECT fund_id, report_date, count(*) AS row_count,
       count(DISTINCT [subclass_id]) AS subclass_count,
       count(DISTINCT (subclass_id, total_assets, nav, net_assets, inflow, outflow, holders)) AS version_count,
       min(line_id) AS first_line_id
FROM $typed_panel
GROUP BY fund_id, report_date
HAVING count(*) > 1
