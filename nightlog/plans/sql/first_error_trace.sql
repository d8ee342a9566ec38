WITH f AS (SELECT * FROM inst_lines SEMI JOIN (SELECT instrument, period, trace_id FROM observations WHERE ERROR) USING (instrument, period, trace_id)),
t AS (SELECT instrument, period, trace_id, min(line_id) AS first_line FROM f GROUP BY ALL),
win AS (SELECT instrument, period, arg_min(trace_id, first_line) AS trace_id FROM t GROUP BY ALL)
SELECT instrument, period, trace_id, count(*) AS n_total,
    count(DISTINCT logtext) + max(CASE WHEN logtext IS NULL THEN 1 ELSE 0 END) AS n_distinct,
    list(logtext ORDER BY line_id) AS trace_logs
FROM f SEMI JOIN win USING (instrument, period, trace_id) GROUP BY ALL
