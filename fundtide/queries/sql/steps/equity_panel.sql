SELECT * EXCLUDE (source_file, matched_by) FROM $equity_lines WHERE fund_id IS NOT NULL AND report_date IS NOT NULL
