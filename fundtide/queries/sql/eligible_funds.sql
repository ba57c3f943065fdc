SELECT fund_id, count(DISTINCT report_date) AS date_count,
       count(DISTINCT report_date) FILTER (strftime(report_date, '%Y%m') = '202506') AS reference_month_dates
FROM $prepared_dataset
GROUP BY fund_id
HAVING date_count >= 3
