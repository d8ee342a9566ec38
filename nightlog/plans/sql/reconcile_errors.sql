WITH t AS (SELECT DISTINCT instrument, period, trace_id FROM inst_lines),
o AS (SELECT instrument, period, trace_id, ERROR FROM observations),
b AS (
    SELECT coalesce(o.instrument, t.instrument) AS instrument, coalesce(o.period, t.period) AS period,
        o.trace_id IS NOT NULL AS in_obs, t.trace_id IS NOT NULL AS in_lines, coalesce(o.ERROR, false) AS err
    FROM o FULL JOIN t ON o.instrument = t.instrument AND o.period = t.period AND o.trace_id = t.trace_id
)
SELECT instrument, period, count(*) FILTER (WHERE in_obs AND err) AS n_failed_obs,
    count(*) FILTER (WHERE in_obs AND err AND in_lines) AS n_failed_traces,
    count(*) FILTER (WHERE in_obs AND NOT in_lines) AS n_obs_without_lines,
    count(*) FILTER (WHERE in_lines AND NOT in_obs) AS n_traces_without_obs
FROM b GROUP BY ALL
