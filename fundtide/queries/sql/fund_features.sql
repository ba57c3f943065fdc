WITH periods AS (SELECT *, fund_id AS series FROM $typed_panel)
SELECT * FROM $series_features
