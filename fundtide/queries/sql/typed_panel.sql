SELECT * EXCLUDE (source_file) FROM $typed_lines WHERE fund_id IS NOT NULL AND report_date IS NOT NULL
