SELECT * EXCLUDE (line_id) FROM $raw_layout_export
WHERE line_id IN (
    SELECT line_id FROM $audit_dates_per_fund QUALIFY dense_rank() OVER (ORDER BY md5('42|' || fund_id)) <= 2
)
