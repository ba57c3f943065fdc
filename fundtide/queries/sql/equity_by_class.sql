SELECT line_id, fund_id, subclass_id FROM $flagged_lines WHERE by_class
