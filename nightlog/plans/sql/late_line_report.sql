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
rec AS (SELECT DISTINCT source_rank, line_id, instrument, period, trace_id, ts FROM lines),
m AS (
    SELECT *, max(ts) OVER (PARTITION BY source_rank, instrument, period, trace_id ORDER BY line_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM rec
),
late AS (
    SELECT source_rank, line_id, instrument, period, trace_id, ts, date_diff('microsecond', ts, prior_max) / 1e6 AS lateness_s
    FROM m WHERE ts IS NOT NULL AND date_diff('microsecond', ts, prior_max) > 600000000
)
SELECT * FROM late
