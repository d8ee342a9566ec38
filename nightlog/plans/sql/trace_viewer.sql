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
d AS (
    SELECT *, row_number() OVER (ORDER BY ts ASC NULLS LAST, source_rank, line_id) - 1 AS position
    FROM lines WHERE instrument = 'MATISSE' AND period = '1m'
)
SELECT position, ts, system, procid, logtext, coalesce(contains(lower(logtext), 'timeout'), false) AS has_timeout FROM d WHERE trace_id = 0
