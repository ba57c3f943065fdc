-- The share value is padded from its shortest digits, since a double holds no more than those.
SELECT line_id, coalesce(fund_type, '') AS tp_fundo_classe, coalesce(fund_id_raw, '') AS cnpj_fundo_classe,
       coalesce(subclass_id, '') AS id_subclasse, strftime(report_date, '%Y-%m-%d') AS dt_comptc,
       coalesce(printf('%.2f', total_assets), '') AS vl_total,
       coalesce(nav::VARCHAR::DECIMAL(38, 12)::VARCHAR, '') AS vl_quota,
       coalesce(printf('%.2f', net_assets), '') AS vl_patrim_liq,
       coalesce(printf('%.2f', inflow), '') AS captc_dia,
       coalesce(printf('%.2f', outflow), '') AS resg_dia,
       coalesce(holders::VARCHAR, '') AS nr_cotst
FROM $prepared_dataset
