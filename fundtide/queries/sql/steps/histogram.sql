-- Forty equally wide bins over column x of the enclosing statement's table "kept".
WITH span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM kept HAVING count(*) > 0
), bins AS (
    SELECT bin::INT AS bin, low + (bin - 1) * ((high - low) / 40) AS lower_edge,
           if(bin = 40, high, low + bin * ((high - low) / 40)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 41)) AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge, count(x) AS row_count
FROM bins LEFT JOIN kept ON x >= lower_edge AND (x < upper_edge OR bin = 40)
GROUP BY ALL
