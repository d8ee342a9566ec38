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
o AS (
    SELECT instrument, period, count(*) AS n_obs, count(*) FILTER (WHERE ERROR) AS n_error,
        count(*) FILTER (WHERE Aborted) AS n_aborted, count(*) FILTER (WHERE TIMEOUT) AS n_timeout
    FROM observations GROUP BY ALL
),
l AS (
    SELECT instrument, period, count(*) FILTER (WHERE source_rank = 0) AS n_inst_lines,
        count(*) FILTER (WHERE source_rank = 1) AS n_subsys_lines, count(*) FILTER (WHERE source_rank = 2) AS n_tel_lines,
        count(DISTINCT trace_id) AS n_traces_with_lines
    FROM lines GROUP BY ALL
)
SELECT instrument, period, coalesce(n_obs, 0) AS n_obs, coalesce(n_error, 0) AS n_error, coalesce(n_aborted, 0) AS n_aborted,
    coalesce(n_timeout, 0) AS n_timeout, coalesce(n_inst_lines, 0) AS n_inst_lines, coalesce(n_subsys_lines, 0) AS n_subsys_lines,
    coalesce(n_tel_lines, 0) AS n_tel_lines, coalesce(n_traces_with_lines, 0) AS n_traces_with_lines
FROM o FULL JOIN l USING (instrument, period)
