-- The one category of each registered fund.
SELECT fund_id, min(category) AS category FROM $clean_classes WHERE has_fund AND category <> '' GROUP BY fund_id
