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
SELECT instrument, system, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS n_lines,
    count(*) FILTER (WHERE logtype = 'ERR') AS n_err
FROM lines WHERE ts IS NOT NULL AND system IS NOT NULL GROUP BY ALL
