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
SELECT source_rank, line_id, instrument, period, trace_id,
    CASE WHEN ts IS NULL THEN 'null_ts' WHEN system IS NULL THEN 'null_system' ELSE 'null_text' END AS reason
FROM lines WHERE ts IS NULL OR system IS NULL OR logtext IS NULL
