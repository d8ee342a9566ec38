WITH t AS (SELECT instrument, period, trace_id, list(logtext ORDER BY line_id) AS trace_logs FROM inst_lines GROUP BY ALL)
SELECT t.instrument, t.period, t.trace_id, t.trace_logs, o.ERROR AS is_error
FROM t LEFT JOIN observations o USING (instrument, period, trace_id)
