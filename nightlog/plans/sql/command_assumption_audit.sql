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
),
msg AS (
    SELECT DISTINCT ON (source_rank, line_id) * FROM messages_all WHERE command IS NOT NULL
),
flagged AS (
    SELECT *,
        CASE WHEN lag(phase) OVER w IS NULL OR phase <= lag(phase) OVER w OR ts IS NULL
                  OR lag(ts) OVER w IS NULL OR date_diff('microsecond', lag(ts) OVER w, ts) > 60000000
             THEN 1 ELSE 0 END AS opens
    FROM msg
    WINDOW w AS (PARTITION BY instrument, period, trace_id, command ORDER BY ts ASC NULLS LAST, source_rank, line_id)
),
numbered AS (
    SELECT *, CAST(sum(opens) OVER (PARTITION BY instrument, period, trace_id, command
                   ORDER BY ts ASC NULLS LAST, source_rank, line_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS exchange_no
    FROM flagged
),
ex AS (
    SELECT instrument, period, trace_id, command, exchange_no,
        max(system) FILTER (WHERE phase = 0) AS sender,
        max(system) FILTER (WHERE phase = 1) AS receiver,
        max(ts) FILTER (WHERE phase = 0) AS sent_ts,
        max(ts) FILTER (WHERE phase = 1) AS received_ts,
        max(ts) FILTER (WHERE phase = 2) AS replied_ts,
        max(peer) FILTER (WHERE phase = 0) AS send_peer,
        bool_or(phase = 0) AS has_send,
        bool_or(phase = 2) AS has_reply,
        bool_or(failed) FILTER (WHERE phase = 2) AS reply_failed
    FROM numbered GROUP BY ALL
),
exchanges AS (
    SELECT instrument, period, trace_id, command, exchange_no, sender, receiver, sent_ts, received_ts, replied_ts,
        date_diff('microsecond', CASE WHEN has_send THEN sent_ts ELSE received_ts END, replied_ts) / 1e6 AS duration_s,
        CASE WHEN reply_failed THEN 'failed' WHEN has_reply THEN 'ok' ELSE 'no_reply' END AS status,
        send_peer
    FROM ex
),
filled AS (
    SELECT instrument, period, trace_id, command, exchange_no,
        coalesce(sender, prev_sender, instrument) AS sender,
        coalesce(receiver, send_peer) AS receiver,
        CASE WHEN sender IS NOT NULL THEN 'logged' WHEN prev_sender IS NOT NULL THEN 'earlier_sender' ELSE 'instrument' END AS sender_rule,
        CASE WHEN receiver IS NOT NULL THEN 'logged' WHEN send_peer IS NOT NULL THEN 'peer' ELSE 'unknown' END AS receiver_rule,
        sent_ts, received_ts, replied_ts, duration_s, status
    FROM (
        SELECT *, last(sender IGNORE NULLS) OVER (PARTITION BY instrument, period, trace_id, command ORDER BY exchange_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_sender
        FROM exchanges
    )
)
SELECT instrument, period, sender_rule, receiver_rule, count(*) AS n_exchanges,
    count(*) / sum(count(*)) OVER (PARTITION BY instrument, period) AS share
FROM filled GROUP BY instrument, period, sender_rule, receiver_rule
