WITH failed AS (SELECT DISTINCT instrument, period, trace_id, START FROM observations WHERE ERROR),
messages AS (
    SELECT DISTINCT instrument, period, trace_id, translate(logtext, '0123456789', '') AS message
    FROM (SELECT * FROM inst_lines UNION ALL BY NAME SELECT * FROM subsys_lines UNION ALL BY NAME SELECT * FROM tel_lines)
    WHERE logtype = 'ERR' AND logtext IS NOT NULL
),
sets AS (
    SELECT f.*, coalesce(list(message) FILTER (WHERE message IS NOT NULL), []) AS m
    FROM failed f LEFT JOIN messages USING (instrument, period, trace_id) GROUP BY ALL
),
pairs AS (
    SELECT a.instrument, a.period, a.trace_id, b.trace_id AS other, b.START AS other_start,
        len(list_intersect(a.m, b.m)) AS n_shared, len(a.m) + len(b.m) AS both_sizes
    FROM sets a JOIN sets b ON a.instrument = b.instrument AND a.period = b.period AND b.START < a.START
),
best AS (
    SELECT *, n_shared / (both_sizes - n_shared) AS similarity FROM pairs WHERE n_shared > 0
    QUALIFY row_number() OVER (PARTITION BY instrument, period, trace_id
        ORDER BY n_shared / (both_sizes - n_shared) DESC, other_start DESC, other) = 1
)
SELECT instrument, period, trace_id, len(m) AS n_messages, other AS similar_trace_id,
    coalesce(n_shared, 0) AS n_shared, coalesce(similarity, 0.0) AS similarity
FROM sets LEFT JOIN best USING (instrument, period, trace_id)
