WITH lines AS (
    SELECT 0 AS source_rank, line_id, logged_at AS ts, instrument, period, trace_id, system, hostname,
           logtype, procname, procid, module, keywname, keywvalue, logtext FROM inst_lines
    UNION ALL
    SELECT 1, line_id, logged_at, instrument, period, trace_id, system, hostname,
           logtype, procname, procid, module, keywname, keywvalue, logtext FROM subsys_lines
    UNION ALL
    SELECT 2, line_id, logged_at, instrument, period, trace_id, system, hostname,
           logtype, procname, procid, module, keywname, keywvalue, logtext FROM tel_lines
)
SELECT source_rank, line_id, instrument, period, trace_id, list_filter(regexp_split_to_array(translate(logtext, ':,''', '   '), '[\t\n\x0b\f\r\x1c-\x1f\x85\pZ]+'), lambda x: x <> '') AS tokens FROM lines WHERE contains(logtext, 'command')
