SELECT line_id, fund_id, subclass_id, matched_by FROM $equity_lines
