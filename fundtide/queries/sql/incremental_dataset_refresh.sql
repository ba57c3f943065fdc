WITH earlier_files AS (
    SELECT * FROM daily_reports WHERE source_file < (SELECT max(source_file) FROM daily_reports)
), first_stored AS (
    WITH daily_reports AS (SELECT * FROM earlier_files)
    SELECT line_id FROM $prepared_dataset
)
SELECT *, line_id NOT IN (SELECT line_id FROM first_stored) AS is_new FROM $prepared_dataset
