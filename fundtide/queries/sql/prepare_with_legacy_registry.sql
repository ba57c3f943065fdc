WITH periods AS (
    SELECT * EXCLUDE (source_file), fund_id AS series FROM $typed_lines
    WHERE fund_id IS NOT NULL AND report_date IS NOT NULL
      AND (contains(lower(fund_type), 'ações') OR contains(lower(fund_type), 'acoes'))
), unlabelled AS $series_features
SELECT * FROM $forward_label WHERE flow_ratio IS NOT NULL
