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
tokens AS (
    SELECT instrument, period, trace_id, token, count(*) AS n
    FROM (SELECT instrument, period, trace_id, unnest(regexp_extract_all(lower(regexp_replace(translate((' ' || coalesce(logtype, '') || ' ' || coalesce(system, '') || ' ' || coalesce(keywname, '') || ' ' || coalesce(keywvalue, '') || ' ' || coalesce(logtext, '')), '0123456789', ''), '([a-z])([A-Z])', '\1 \2', 'g')), '[a-z]+')) AS token FROM lines )
    GROUP BY ALL
),
labelled AS (SELECT DISTINCT instrument, period, trace_id, ERROR AS is_error FROM observations WHERE ERROR IS NOT NULL),
train AS (SELECT * FROM labelled WHERE trace_id % 5 <> 4),
test AS (SELECT * FROM labelled WHERE trace_id % 5 = 4),
ct AS (SELECT is_error, token, sum(n) AS n_ct FROM tokens JOIN train USING (instrument, period, trace_id) GROUP BY ALL),
v AS (SELECT count(DISTINCT token) AS v FROM ct),
nc AS (SELECT is_error, sum(n_ct) AS n_c FROM ct GROUP BY ALL),
classes AS (SELECT * FROM (VALUES (true), (false)) t(is_error)),
vocab AS (SELECT DISTINCT token FROM ct),
lp AS (
    SELECT c.is_error, vocab.token,
        ln((coalesce(ct.n_ct, 0) + 1) / (coalesce(nc.n_c, 0) + v.v)) AS log_prob
    FROM classes c CROSS JOIN vocab CROSS JOIN v
    LEFT JOIN ct ON ct.is_error = c.is_error AND ct.token = vocab.token
    LEFT JOIN nc ON nc.is_error = c.is_error
),
weights AS (
    SELECT token, max(log_prob) FILTER (WHERE is_error) - max(log_prob) FILTER (WHERE NOT is_error) AS weight FROM lp GROUP BY ALL
),
prior AS (
    SELECT ln((count(*) FILTER (WHERE is_error) + 1.0) / (count(*) FILTER (WHERE NOT is_error) + 1.0)) AS p FROM train
),
lines_early AS (
    SELECT l.*, f.first_ts, f.last_ts FROM lines l JOIN test USING (instrument, period, trace_id)
    JOIN (SELECT instrument, period, trace_id, min(ts) AS first_ts, max(ts) AS last_ts FROM lines GROUP BY ALL) f
        USING (instrument, period, trace_id)
),
early AS (
    SELECT l.*, m.minutes FROM lines_early l CROSS JOIN (VALUES (1), (5), (15), (60)) m(minutes)
    WHERE ts <= first_ts + to_minutes(m.minutes) AND last_ts > first_ts + to_minutes(m.minutes)
),
early_tokens AS (
    SELECT instrument, period, trace_id, minutes, unnest(regexp_extract_all(lower(regexp_replace(translate((' ' || coalesce(logtype, '') || ' ' || coalesce(system, '') || ' ' || coalesce(keywname, '') || ' ' || coalesce(keywvalue, '') || ' ' || coalesce(logtext, '')), '0123456789', ''), '([a-z])([A-Z])', '\1 \2', 'g')), '[a-z]+')) AS token
    FROM early
),
sums AS (
    SELECT instrument, period, trace_id, minutes, sum(weight) AS s FROM early_tokens JOIN weights USING (token) GROUP BY ALL
),
seen AS (
    SELECT instrument, period, trace_id, minutes, coalesce(bool_or(logtype = 'ERR'), false) AS error_seen FROM early GROUP BY ALL
)
SELECT t.instrument, t.period, t.trace_id, e.minutes, prior.p + coalesce(sums.s, 0) AS nb_score,
    prior.p + coalesce(sums.s, 0) > 0 AS nb, e.error_seen, t.is_error
FROM test t JOIN seen e USING (instrument, period, trace_id) CROSS JOIN prior
LEFT JOIN sums USING (instrument, period, trace_id, minutes)
