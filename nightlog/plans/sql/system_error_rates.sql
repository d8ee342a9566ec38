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
SELECT system, CAST(ts AS DATE) AS day, count(*) AS n_lines, count(*) FILTER (WHERE logtype = 'ERR') AS n_err,
    count(*) FILTER (WHERE logtype = 'WARNING') AS n_warn, count(*) FILTER (WHERE logtype = 'ERR') / count(*) AS err_rate
FROM lines WHERE system IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
