SELECT f.id_registro_fundo AS fund_key, class_key, nullif(s.id_subclasse, '') AS subclass_id,
       fund_id, f.denominacao_social AS fund_name, category
FROM registry_funds f
LEFT JOIN $clean_classes c ON c.fund_key = f.id_registro_fundo
LEFT JOIN registry_subclasses s ON s.id_registro_classe = c.class_key
