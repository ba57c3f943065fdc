WITH marked AS (
    SELECT *, row_number() OVER (ORDER BY report_date, fund_id, line_id) <= floor(0.8 * count(*) OVER ()) AS is_train
    FROM $prepared_dataset
), stacked AS (
    (WITH wide AS (SELECT * EXCLUDE (is_train) FROM marked WHERE is_train)
     SELECT *, true AS is_train FROM $stacked_features)
    UNION ALL
    (WITH wide AS (SELECT * EXCLUDE (is_train) FROM marked WHERE NOT is_train)
     SELECT *, false FROM $stacked_features)
), edges AS (
    SELECT feature, coalesce(quantile_cont(value, [0.2, 0.4, 0.6, 0.8]) FILTER (is_train), []) AS edges
    FROM stacked GROUP BY feature
), shares AS (
    SELECT feature, if(value IS NULL, 0, 1 + len(list_filter(edges, lambda e: e < value))) AS bucket,
           count(*) FILTER (is_train) / (SELECT count(*) FROM marked WHERE is_train) AS train,
           count(*) FILTER (NOT is_train) / (SELECT count(*) FROM marked WHERE NOT is_train) AS test
    FROM stacked JOIN edges USING (feature)
    GROUP BY feature, bucket
)
SELECT feature, sum(if(bucket = 0, train, 0)) AS train_null_share, sum(if(bucket = 0, test, 0)) AS test_null_share,
       sum((greatest(test, 1e-4) - greatest(train, 1e-4)) * ln(greatest(test, 1e-4) / greatest(train, 1e-4)))
           AS stability_index
FROM shares
GROUP BY feature
