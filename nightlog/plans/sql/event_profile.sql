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
ev AS (SELECT instrument, period, (' ' || coalesce(logtype, '') || ' ' || coalesce(system, '') || ' ' || coalesce(keywname, '') || ' ' || coalesce(keywvalue, '') || ' ' || coalesce(logtext, '')) AS event FROM lines),
long AS (
    SELECT instrument, period, 'event' AS "column", event AS value FROM ev
    UNION ALL SELECT instrument, period, 'tokenized', translate(event, '0123456789', '') FROM ev
),
c AS (SELECT instrument, period, "column", value, count(*) AS c FROM long GROUP BY ALL)
SELECT instrument, period, "column", CAST(sum(c) AS BIGINT) AS n, count(*) AS n_unique,
    arg_min(value, (-c, value)) AS top, max(c) AS freq
FROM c GROUP BY ALL
