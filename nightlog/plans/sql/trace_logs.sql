SELECT instrument, period, trace_id, list(logtext ORDER BY line_id) AS trace_logs FROM inst_lines GROUP BY ALL
