-- Typed lines with the verdict of each equity rule.
WITH equity AS (SELECT * FROM $clean_classes WHERE has_fund AND contains(lower(category), 'ações'))
SELECT *,
       coalesce(fund_id IN (SELECT fund_id FROM equity), false) AS by_class,
       coalesce(subclass_id IN (
           SELECT id_subclasse FROM registry_subclasses JOIN equity ON id_registro_classe = class_key
       ), false) AS by_subclass,
       coalesce(contains(lower(fund_type), 'ações') OR contains(lower(fund_type), 'acoes'), false) AS by_type
FROM $typed_lines
