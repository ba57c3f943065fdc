WITH kept AS (SELECT *, true AS fitted FROM $trimmed_dataset)
SELECT * EXCLUDE (fitted) FROM $filled_features
