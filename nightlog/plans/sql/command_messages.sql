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
matched AS (
    SELECT l.*, r.rule_id, r.priority, r.pattern, r.phase, r.failed, r.command_group, r.peer_group, r.params_group
    FROM (SELECT *, row_number() OVER () AS rid FROM lines) l JOIN command_rules r ON l.logtext IS NOT NULL AND regexp_matches(l.logtext, r.pattern)
),
first_rule AS (
    SELECT * FROM matched QUALIFY row_number() OVER (
        PARTITION BY rid ORDER BY priority) = 1
),
messages_all AS (
    SELECT source_rank, line_id, instrument, period, trace_id, ts, system, rule_id, phase,
        nullif(CASE command_group WHEN 1 THEN regexp_extract(logtext, pattern, 1) WHEN 2 THEN regexp_extract(logtext, pattern, 2)
             WHEN 3 THEN regexp_extract(logtext, pattern, 3) WHEN 4 THEN regexp_extract(logtext, pattern, 4) END, '') AS command,
        nullif(CASE peer_group WHEN 1 THEN regexp_extract(logtext, pattern, 1) WHEN 2 THEN regexp_extract(logtext, pattern, 2)
             WHEN 3 THEN regexp_extract(logtext, pattern, 3) WHEN 4 THEN regexp_extract(logtext, pattern, 4) END, '') AS peer,
        nullif(CASE params_group WHEN 1 THEN regexp_extract(logtext, pattern, 1) WHEN 2 THEN regexp_extract(logtext, pattern, 2)
             WHEN 3 THEN regexp_extract(logtext, pattern, 3) WHEN 4 THEN regexp_extract(logtext, pattern, 4) END, '') AS params,
        failed
    FROM first_rule
)
SELECT * FROM messages_all
