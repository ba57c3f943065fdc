WITH periods AS (SELECT *, fund_id AS series FROM $equity_panel)
SELECT * FROM $series_features
