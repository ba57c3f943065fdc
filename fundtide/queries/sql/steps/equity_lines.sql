-- The typed lines of the first equity rule that selects any.
SELECT * EXCLUDE (by_class, by_subclass, by_type),
       CASE WHEN bool_or(by_class) OVER () THEN 'class'
            WHEN bool_or(by_subclass) OVER () THEN 'subclass'
            ELSE 'type' END AS matched_by
FROM $flagged_lines
QUALIFY CASE matched_by WHEN 'class' THEN by_class WHEN 'subclass' THEN by_subclass ELSE by_type END
