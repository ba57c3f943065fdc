WITH days AS (
    SELECT DISTINCT fund_id, report_date, dense_rank() OVER (ORDER BY report_date) AS trading_day FROM $typed_panel
)
SELECT fund_id, lag(report_date) OVER w AS last_before, report_date AS first_after,
       trading_day - lag(trading_day) OVER w - 1 AS missed_days,
       date_diff('day', lag(report_date) OVER w, report_date) AS calendar_days
FROM days
WINDOW w AS (PARTITION BY fund_id ORDER BY report_date)
QUALIFY missed_days > 0
