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
c AS (SELECT instrument, translate(logtext, '0123456789', '') AS template, count(*) AS n FROM lines
      WHERE logtype = 'ERR' AND logtext IS NOT NULL GROUP BY ALL)
SELECT instrument, CAST(row_number() OVER (PARTITION BY instrument ORDER BY n DESC, template) AS INTEGER) AS rank, template, n
FROM c QUALIFY rank <= 10
