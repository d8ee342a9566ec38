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
SELECT instrument, period,
    row_number() OVER (PARTITION BY instrument, period ORDER BY ts ASC NULLS LAST, source_rank, line_id) - 1 AS position,
    ts, source_rank, line_id, trace_id, system, logtype, procname, procid, keywname, keywvalue, logtext
FROM lines
