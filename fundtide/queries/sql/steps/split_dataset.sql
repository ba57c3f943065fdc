SELECT *, row_number() OVER (ORDER BY report_date, fund_id, line_id) AS row_no,
       if(row_no <= floor(0.8 * count(*) OVER ()), 'train', 'test') AS split
FROM $trimmed_dataset
