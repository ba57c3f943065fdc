SELECT by_class, by_subclass, by_type, count(*) AS line_count, count(DISTINCT fund_id) AS fund_count
FROM $flagged_lines
GROUP BY by_class, by_subclass, by_type
