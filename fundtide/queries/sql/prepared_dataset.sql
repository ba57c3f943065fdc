WITH unlabelled AS $equity_features
SELECT * FROM $forward_label WHERE flow_ratio IS NOT NULL
