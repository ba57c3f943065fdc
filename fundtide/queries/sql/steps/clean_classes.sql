-- Registry classes with a clean id, and whether their fund is registered.
SELECT id_registro_fundo AS fund_key, id_registro_classe AS class_key, classificacao_anbima AS category,
       nullif(nullif(nullif(regexp_replace(cnpj_classe, '[./ -]', '', 'g'), ''), 'nan'), 'None') AS fund_id,
       EXISTS (SELECT 1 FROM registry_funds f WHERE f.id_registro_fundo = c.id_registro_fundo) AS has_fund
FROM registry_classes c
