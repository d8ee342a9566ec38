WITH lines AS (
    SELECT 0 AS source_rank, line_id, logged_at AS ts, instrument, period, trace_id, system, hostname,
           logtype, procname, procid, module, keywname, keywvalue, logtext FROM inst_lines
    UNION ALL
    SELECT 1, line_id, logged_at, instrument, period, trace_id, system, hostname,
           logtype, procname, procid, module, keywname, keywvalue, logtext FROM subsys_lines
    UNION ALL
    SELECT 2, line_id, logged_at, instrument, period, trace_id, system, hostname,
           logtype, procname, procid, module, keywname, keywvalue, logtext FROM tel_lines
),
t AS (SELECT instrument, period, trace_id, bool_or(coalesce(contains(lower(logtext), 'timeout'), false)) AS h FROM lines GROUP BY ALL)
SELECT o.instrument, o.period, o.TIMEOUT AS is_timeout, coalesce(t.h, false) AS has_timeout_line, count(*) AS n
FROM observations o LEFT JOIN t USING (instrument, period, trace_id)
WHERE o.TIMEOUT IS NOT NULL GROUP BY ALL
