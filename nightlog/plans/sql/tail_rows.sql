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
b AS (
    SELECT *, row_number() OVER (PARTITION BY instrument, period, trace_id ORDER BY ts DESC NULLS FIRST, source_rank DESC, line_id DESC) AS back,
        count(*) OVER (PARTITION BY instrument, period, trace_id) AS total
    FROM lines
)
SELECT instrument, period, trace_id, CAST(least(total, 30) - back + 1 AS INTEGER) AS rn, ts, source_rank, line_id, logtext
FROM b WHERE back <= 30
