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
tok AS (SELECT instrument, period, trace_id, list_filter(regexp_split_to_array(translate(logtext, ':,''', '   '), '[\t\n\x0b\f\r\x1c-\x1f\x85\pZ]+'), lambda x: x <> '') AS t FROM lines WHERE contains(logtext, 'command'))
SELECT DISTINCT instrument, period, trace_id, command FROM (SELECT *, CASE WHEN list_position(t, 'command') IS NOT NULL
              AND t[list_position(t, 'command') + 1] NOT IN ('...', 'done.', 'to')
         THEN t[list_position(t, 'command') + 1] END AS command FROM tok)
WHERE command IS NOT NULL
