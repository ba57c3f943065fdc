-- One row per row of the enclosing statement's table "wide" and feature, the label counting as one.
SELECT label, feature, value
FROM (
    SELECT flow_ratio AS label,
           COLUMNS(* EXCLUDE (
               line_id, fund_type, fund_id_raw, subclass_id, report_date, fund_id, flow_sum, net_assets_lag
           ))::DOUBLE
    FROM wide
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (label))))
