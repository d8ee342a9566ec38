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
b AS (SELECT instrument, period, trace_id, min(ts) AS first_ts, max(ts) AS last_ts FROM lines WHERE ts IS NOT NULL GROUP BY ALL)
SELECT instrument, period, trace_id, first_ts, last_ts,
    date_diff('microsecond', o.START, first_ts) / 1e6 AS start_gap_s,
    date_diff('microsecond', last_ts, o."END") / 1e6 AS end_gap_s
FROM observations o JOIN b USING (instrument, period, trace_id)
