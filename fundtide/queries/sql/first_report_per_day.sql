SELECT *, count(*) OVER (PARTITION BY fund_id, report_date) AS row_count
FROM $typed_panel
QUALIFY line_id = min(line_id) OVER (PARTITION BY fund_id, report_date)
