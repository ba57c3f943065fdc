SELECT line_id, fund_id, report_date, row_no, split FROM $split_dataset
