WITH classes AS $clean_classes
SELECT fund_id,
       CASE WHEN fund_id IN (SELECT fund_id FROM classes WHERE has_fund) THEN 'current'
            WHEN fund_id IN (SELECT fund_id FROM classes) THEN 'orphan_class'
            WHEN fund_id IN (SELECT regexp_replace(cnpj_fundo, '[./ -]', '', 'g') FROM legacy_registry) THEN 'legacy'
            ELSE 'unknown' END AS registry_status,
       count(*) AS report_rows, min(report_date) AS first_date, max(report_date) AS last_date
FROM $typed_panel
GROUP BY fund_id
