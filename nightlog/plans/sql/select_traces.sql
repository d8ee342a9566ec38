WITH lines AS (
    SELECT 0 AS source_rank, line_id, logged_at AS ts, instrument, period, trace_id, system, hostname,
           logtype, procname, procid, module, keywname, keywvalue, logtext FROM inst_lines
    UNION ALL
    SELECT 1, line_id, logged_at, instrument, period, trace_id, system, hostname,
           logtype, procname, procid, module, keywname, keywvalue, logtext FROM subsys_lines
    UNION ALL
    SELECT 2, line_id, logged_at, instrument, period, trace_id, system, hostname,
           logtype, procname, procid, module, keywname, keywvalue, logtext FROM tel_lines
)
SELECT instrument || '-' || period || '#' || CAST(trace_id AS VARCHAR) AS title, ts, source_rank, line_id, system, procid, logtext
FROM lines
WHERE (instrument, period, trace_id) IN (('MATISSE', '1m', 0), ('GRAVITY', '6m', 1), ('PIONIER', '1d', 1))
