SELECT fund_id, report_date, line_id,
       if(reference_month_dates >= 3, reference_month_dates, date_count) AS candidate_dates,
       reference_month_dates >= 3 AS from_reference_month
FROM (SELECT fund_id, report_date, min(line_id) AS line_id FROM $prepared_dataset GROUP BY fund_id, report_date)
JOIN $eligible_funds USING (fund_id)
WHERE reference_month_dates < 3 OR strftime(report_date, '%Y%m') = '202506'
QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY md5('42|' || fund_id || '|' || report_date)) <= 3
