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
r AS (SELECT DISTINCT source_rank, line_id, instrument, period, trace_id, ts, logtype, logtext FROM lines)
SELECT instrument, period, trace_id, count(*) AS n_lines, count(*) FILTER (WHERE logtype = 'ERR') AS n_err,
    bool_or(coalesce(contains(lower(logtext), 'timeout'), false)) AS has_timeout, min(ts) AS first_ts, max(ts) AS last_ts,
    arg_max_null(logtext, (ts, source_rank, line_id)) FILTER (WHERE ts IS NOT NULL) AS last_logtext
FROM r GROUP BY ALL
