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
SELECT instrument, period, trace_id, rn, ts, source_rank, line_id, logtext FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY instrument, period, trace_id ORDER BY ts ASC NULLS LAST, source_rank, line_id) AS INTEGER) AS rn
    FROM lines
) WHERE rn <= 5
