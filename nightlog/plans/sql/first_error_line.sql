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
s AS (SELECT instrument, period, trace_id, min(ts) AS start FROM lines GROUP BY ALL),
e AS (
    SELECT * FROM lines WHERE logtype = 'ERR'
    QUALIFY row_number() OVER (PARTITION BY instrument, period, trace_id ORDER BY ts ASC NULLS LAST, source_rank, line_id) = 1
)
SELECT e.instrument, e.period, e.trace_id, e.ts, e.source_rank, e.line_id, e.system, e.logtext,
    date_diff('microsecond', s.start, e.ts) / 1e6 AS secs_from_start
FROM e JOIN s USING (instrument, period, trace_id)
