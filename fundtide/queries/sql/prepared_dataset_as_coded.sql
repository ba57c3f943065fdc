WITH unlabelled AS $equity_features
SELECT * FROM $trailing_label WHERE flow_ratio IS NOT NULL
