WITH kept AS (SELECT flow_ratio AS x FROM $trimmed_dataset)
SELECT * FROM $histogram
