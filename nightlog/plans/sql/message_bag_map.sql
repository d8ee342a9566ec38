WITH failed AS (SELECT instrument, period, trace_id FROM observations WHERE ERROR),
f AS (SELECT l.instrument, l.period, l.trace_id, logtext, count(*) AS n FROM inst_lines l SEMI JOIN failed USING (instrument, period, trace_id) GROUP BY ALL)
SELECT instrument, period, trace_id,
    map_from_entries(coalesce(list(struct_pack(k := logtext, v := n)) FILTER (WHERE logtext IS NOT NULL), [])) AS bag,
    CAST(coalesce(sum(n) FILTER (WHERE logtext IS NULL), 0) AS BIGINT) AS n_null
FROM f GROUP BY ALL
