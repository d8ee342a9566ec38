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
)
SELECT instrument, period, trace_id, sa_1_score, sa_1_score < 0 AS sa_1, sa_2_score, sa_2_score < 0 AS sa_2 FROM sa
