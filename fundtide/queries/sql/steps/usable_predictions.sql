SELECT nullif(nullif(nullif(regexp_replace(cnpj_fundo_classe, '[./ -]', '', 'g'), ''), 'nan'), 'None') AS fund_id,
       CASE WHEN regexp_full_match(dt_comptc, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt_comptc >= '0001'
            THEN try_cast(dt_comptc AS DATE) END AS report_date,
       valor_real AS actual, predicao AS predicted
FROM past_predictions
WHERE isfinite(valor_real) AND isfinite(predicao)
