SELECT report_date, count(*) AS line_count, count(DISTINCT fund_id) AS fund_count,
       sum(l.inflow) AS inflow, sum(l.outflow) AS outflow, sum(l.inflow - l.outflow) AS net_flow
FROM $flagged_lines l
WHERE by_class AND report_date IS NOT NULL
GROUP BY report_date
