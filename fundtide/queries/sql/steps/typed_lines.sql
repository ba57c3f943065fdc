-- Every report line with its fields typed.
WITH cleaned AS (
    SELECT line_id, source_file, tp_fundo_classe, cnpj_fundo_classe, id_subclasse, dt_comptc,
           regexp_replace(cnpj_fundo_classe, '[./ -]', '', 'g') AS bare_id,
           list_transform(
               [vl_total, vl_quota, vl_patrim_liq, captc_dia, resg_dia, nr_cotst],
               lambda x: regexp_extract(
                   trim(CASE WHEN contains(x, ',') THEN replace(replace(x, '.', ''), ',', '.') ELSE x END, ' '),
                   '^[+-]?[0-9]+(\.[0-9]+)?\z'
               )
           ) AS digits
    FROM daily_reports
), numbered AS (
    SELECT *, list_transform(digits, lambda x: CASE WHEN isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END) AS numbers
    FROM cleaned
)
SELECT line_id, source_file,
       nullif(tp_fundo_classe, '') AS fund_type,
       nullif(cnpj_fundo_classe, '') AS fund_id_raw,
       nullif(id_subclasse, '') AS subclass_id,
       CASE WHEN regexp_full_match(dt_comptc, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt_comptc >= '0001'
            THEN try_cast(dt_comptc AS DATE) END AS report_date,
       numbers[1] AS total_assets, numbers[2] AS nav, numbers[3] AS net_assets,
       numbers[4] AS inflow, numbers[5] AS outflow,
       try_cast(split_part(digits[6], '.', 1) AS BIGINT) AS holders,
       CASE WHEN bare_id NOT IN ('', 'nan', 'None') THEN bare_id END AS fund_id
FROM numbered
