SELECT instrument, period, trace_id, list(logtext ORDER BY line_id) AS trace_logs
FROM inst_lines SEMI JOIN (SELECT instrument, period, trace_id FROM observations WHERE ERROR) USING (instrument, period, trace_id)
GROUP BY ALL
