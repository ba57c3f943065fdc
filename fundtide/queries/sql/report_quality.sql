WITH fields AS (
    SELECT raw.source_file, unnest([
        {field: 'cnpj_fundo_classe', filed: cnpj_fundo_classe, valid: fund_id IS NOT NULL, is_number: false},
        {field: 'dt_comptc', filed: dt_comptc, valid: report_date IS NOT NULL, is_number: false},
        {field: 'vl_total', filed: vl_total, valid: total_assets IS NOT NULL, is_number: true},
        {field: 'vl_quota', filed: vl_quota, valid: nav IS NOT NULL, is_number: true},
        {field: 'vl_patrim_liq', filed: vl_patrim_liq, valid: net_assets IS NOT NULL, is_number: true},
        {field: 'captc_dia', filed: captc_dia, valid: inflow IS NOT NULL, is_number: true},
        {field: 'resg_dia', filed: resg_dia, valid: outflow IS NOT NULL, is_number: true},
        {field: 'nr_cotst', filed: nr_cotst, valid: holders IS NOT NULL, is_number: true}
    ], recursive := true)
    FROM daily_reports raw JOIN $typed_lines USING (line_id)
)
SELECT source_file, field, count(*) AS line_count,
       count(*) FILTER (coalesce(filed, '') = '') AS empty_count,
       count(*) FILTER (filed <> '' AND NOT valid) AS invalid_count,
       count(*) FILTER (valid) AS valid_count,
       count(*) FILTER (valid AND is_number AND contains(filed, ',')) AS decimal_comma_count
FROM fields
GROUP BY source_file, field
