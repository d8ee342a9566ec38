WITH model AS (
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
        FROM (SELECT instrument, period, trace_id, unnest(regexp_extract_all(lower(regexp_replace(translate((' ' || coalesce(logtype, '') || ' ' || coalesce(system, '') || ' ' || coalesce(keywname, '') || ' ' || coalesce(keywvalue, '') || ' ' || coalesce(logtext, '')), '0123456789', ''), '([a-z])([A-Z])', '\1 \2', 'g')), '[a-z]+')) AS token FROM lines) GROUP BY ALL
    ),
    train AS (SELECT DISTINCT instrument, period, trace_id, ERROR AS is_error FROM observations WHERE ERROR IS NOT NULL AND trace_id % 5 <> 4),
    ct AS (SELECT is_error, token, sum(n) AS n_ct FROM tokens JOIN train USING (instrument, period, trace_id) GROUP BY ALL),
    v AS (SELECT count(DISTINCT token) AS v FROM ct),
    nc AS (SELECT is_error, sum(n_ct) AS n_c FROM ct GROUP BY ALL),
    classes AS (SELECT * FROM (VALUES (true), (false)) t(is_error)),
    vocab AS (SELECT DISTINCT token FROM ct)
    SELECT c.is_error, vocab.token, ln((coalesce(ct.n_ct, 0) + 1) / (coalesce(nc.n_c, 0) + v.v)) AS log_prob
    FROM classes c CROSS JOIN vocab CROSS JOIN v
    LEFT JOIN ct ON ct.is_error = c.is_error AND ct.token = vocab.token
    LEFT JOIN nc ON nc.is_error = c.is_error
    UNION ALL
    SELECT c.is_error, NULL, ln((count(t.is_error) + 1.0) / ((SELECT count(*) FROM train) + 2.0))
    FROM classes c LEFT JOIN train t ON t.is_error = c.is_error GROUP BY c.is_error
),
weights AS (
    SELECT token,
        max(log_prob) FILTER (WHERE is_error) - max(log_prob) FILTER (WHERE NOT is_error) AS weight
    FROM model WHERE token IS NOT NULL GROUP BY token
),
ranked AS (
    SELECT 'error' AS direction, row_number() OVER (ORDER BY weight DESC, token) AS rank, token, weight FROM weights
    UNION ALL
    SELECT 'ok', row_number() OVER (ORDER BY weight ASC, token), token, weight FROM weights
)
SELECT direction, CAST(rank AS INTEGER) AS rank, token, weight FROM ranked WHERE rank <= 20
