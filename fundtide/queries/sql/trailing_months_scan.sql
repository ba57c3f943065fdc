SELECT * EXCLUDE (source_file), substr(source_file, 15, 6) AS file_month
FROM $typed_lines
WHERE fund_id IS NOT NULL AND report_date IS NOT NULL
  AND regexp_matches(source_file, '^inf_diario_fi_2025(0[1-9]|1[0-2])')
