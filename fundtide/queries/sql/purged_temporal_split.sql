WITH ends AS (
    SELECT line_id, lead(report_date, 21) OVER (PARTITION BY fund_id ORDER BY report_date, line_id) AS label_end_date
    FROM $equity_panel
), cut AS (
    SELECT *, min(report_date) FILTER (split = 'test') OVER () AS test_start FROM $temporal_split
)
SELECT line_id, fund_id, report_date, row_no, label_end_date,
       if(split = 'train' AND label_end_date >= test_start, 'purged', split) AS split
FROM cut JOIN ends USING (line_id)
