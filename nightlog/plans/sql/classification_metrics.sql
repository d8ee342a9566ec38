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
sums AS (
    SELECT instrument, period, trace_id, sum(n * weight) AS s FROM tokens JOIN weights USING (token) GROUP BY ALL
),
scored AS (
    SELECT t.is_error AS y, prior.p + coalesce(sums.s, 0) > 0 AS p
    FROM test t CROSS JOIN prior LEFT JOIN sums USING (instrument, period, trace_id)
),
c AS (
    SELECT CAST(count(*) FILTER (WHERE y AND p) AS DOUBLE) AS tp, CAST(count(*) FILTER (WHERE NOT y AND p) AS DOUBLE) AS fp,
           CAST(count(*) FILTER (WHERE y AND NOT p) AS DOUBLE) AS fn, CAST(count(*) FILTER (WHERE NOT y AND NOT p) AS DOUBLE) AS tn
    FROM scored
),
m AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS pt, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS rt,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS pf, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS rf,
        tp + fp + fn + tn AS total FROM c
),
f AS (
    SELECT *, CASE WHEN pt + rt = 0 THEN 0 ELSE 2 * pt * rt / (pt + rt) END AS ft,
        CASE WHEN pf + rf = 0 THEN 0 ELSE 2 * pf * rf / (pf + rf) END AS ff FROM m
)
SELECT 'false' AS "row", pf AS precision, rf AS recall, ff AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT 'true', pt, rt, ft, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN 0 ELSE (tp + tn) / total END, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (pt + pf) / 2, (rt + rf) / 2, (ft + ff) / 2, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
    CASE WHEN total = 0 THEN 0 ELSE (pt * (tp + fn) + pf * (tn + fp)) / total END,
    CASE WHEN total = 0 THEN 0 ELSE (rt * (tp + fn) + rf * (tn + fp)) / total END,
    CASE WHEN total = 0 THEN 0 ELSE (ft * (tp + fn) + ff * (tn + fp)) / total END, CAST(total AS BIGINT) FROM f
