SELECT DISTINCT instrument, period, trace_id FROM inst_lines
