SELECT l.instrument, l.period, l.trace_id, l.logtext, count(*) AS n
FROM inst_lines l SEMI JOIN (SELECT instrument, period, trace_id FROM observations WHERE ERROR) USING (instrument, period, trace_id)
GROUP BY ALL
