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
vocab AS (SELECT DISTINCT token FROM ct),
lp AS (
    SELECT c.is_error, vocab.token, ln((coalesce(ct.n_ct, 0) + 1) / (coalesce(nc.n_c, 0) + v.v)) AS log_prob
    FROM classes c CROSS JOIN vocab CROSS JOIN v
    LEFT JOIN ct ON ct.is_error = c.is_error AND ct.token = vocab.token
    LEFT JOIN nc ON nc.is_error = c.is_error
),
weights AS (
    SELECT token, max(log_prob) FILTER (WHERE is_error) - max(log_prob) FILTER (WHERE NOT is_error) AS weight FROM lp GROUP BY ALL
),
prior AS (SELECT ln((count(*) FILTER (WHERE is_error) + 1.0) / (count(*) FILTER (WHERE NOT is_error) + 1.0)) AS p FROM train),
sums AS (SELECT instrument, period, trace_id, sum(n * weight) AS s FROM tokens JOIN weights USING (token) GROUP BY ALL),
nb AS (
    SELECT o.instrument, o.period, o.trace_id, prior.p + coalesce(sums.s, 0) AS nb_score, prior.p + coalesce(sums.s, 0) > 0 AS nb,
        o.ERROR AS is_error
    FROM observations o CROSS JOIN prior LEFT JOIN sums USING (instrument, period, trace_id)
),
per_line AS (
    SELECT instrument, period, trace_id, source_rank, line_id, ts, logtext, rid,
        coalesce(sum(polarity), 0) AS line_sum, count(polarity) AS n_matched
    FROM (
        SELECT l.*, CAST(tw.polarity AS DECIMAL(38, 12)) AS polarity FROM (
            SELECT *, unnest(CASE WHEN len(w) = 0 THEN [NULL] ELSE w END) AS token
            FROM (SELECT *, regexp_extract_all(lower(regexp_replace(translate((' ' || coalesce(logtype, '') || ' ' || coalesce(system, '') || ' ' || coalesce(keywname, '') || ' ' || coalesce(keywvalue, '') || ' ' || coalesce(logtext, '')), '0123456789', ''), '([a-z])([A-Z])', '\1 \2', 'g')), '[a-z]+') AS w, row_number() OVER () AS rid FROM lines)
        ) l LEFT JOIN tone_words tw USING (token)
    ) GROUP BY ALL
),
sa AS (
    SELECT instrument, period, trace_id,
        CASE WHEN sum(n_matched) > 0 THEN CAST(sum(line_sum) AS DOUBLE) / sum(n_matched) ELSE 0.0 END AS sa_1_score,
        CAST(min(line_sum) AS DOUBLE) AS sa_2_score
    FROM per_line GROUP BY ALL
),
j AS (SELECT * FROM nb JOIN sa USING (instrument, period, trace_id)),
long AS (
    SELECT 'sa_1' AS model, nb_score, nb, sa_1_score AS s, sa_1_score < 0 AS l FROM j
    UNION ALL SELECT 'sa_2', nb_score, nb, sa_2_score, sa_2_score < 0 FROM j
)
SELECT model, count(*) AS n,
    CASE WHEN count(*) >= 2 AND stddev_samp(nb_score) * stddev_samp(s) <> 0
         THEN covar_samp(nb_score, s) / (stddev_samp(nb_score) * stddev_samp(s)) END AS pearson,
    CASE WHEN count(*) >= 2 AND stddev_samp(nb::INT::DOUBLE) * stddev_samp(l::INT::DOUBLE) <> 0
         THEN covar_samp(nb::INT::DOUBLE, l::INT::DOUBLE) / (stddev_samp(nb::INT::DOUBLE) * stddev_samp(l::INT::DOUBLE)) END AS phi,
    count(*) FILTER (WHERE nb AND l) AS n_tt, count(*) FILTER (WHERE nb AND NOT l) AS n_tf,
    count(*) FILTER (WHERE NOT nb AND l) AS n_ft, count(*) FILTER (WHERE NOT nb AND NOT l) AS n_ff
FROM long GROUP BY ALL
