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
ev AS (
    SELECT DISTINCT source_rank, line_id, instrument, period, trace_id, ts, keywname, keywvalue FROM lines
    WHERE logtype = 'FEVT' AND keywname IS NOT NULL AND keywname <> '' AND ts IS NOT NULL
),
c AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0 WHEN keywvalue IS NOT DISTINCT FROM lag(keywvalue) OVER w THEN 0 ELSE 1 END AS ch
    FROM ev WINDOW w AS (PARTITION BY instrument, period, trace_id, keywname ORDER BY ts, source_rank, line_id)
)
SELECT instrument, period, trace_id, keywname, arg_max_null(keywvalue, (ts, source_rank, line_id)) AS last_value, max(ts) AS last_ts,
    count(*) AS n_updates, CAST(sum(ch) AS BIGINT) AS n_changes
FROM c GROUP BY ALL
