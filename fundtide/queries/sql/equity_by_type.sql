SELECT line_id, fund_id, fund_type FROM $flagged_lines WHERE by_type
