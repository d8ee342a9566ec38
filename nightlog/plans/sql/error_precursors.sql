WITH lines AS (
    SELECT DISTINCT ON (source_rank, line_id) * FROM (
        SELECT 0 AS source_rank, * FROM inst_lines
        UNION ALL BY NAME SELECT 1 AS source_rank, * FROM subsys_lines
        UNION ALL BY NAME SELECT 2 AS source_rank, * FROM tel_lines)
    WHERE logged_at IS NOT NULL
),
errors AS (SELECT instrument, period, trace_id, logged_at FROM lines WHERE logtype = 'ERR'),
events AS (
    SELECT instrument, period, trace_id, logged_at,
        translate(' ' || coalesce(logtype, '') || ' ' || coalesce(system, '') || ' ' || coalesce(keywname, '') || ' '
            || coalesce(keywvalue, '') || ' ' || coalesce(logtext, ''), '0123456789', '') AS event
    FROM lines WHERE logtype IS DISTINCT FROM 'ERR'
),
marked AS (
    SELECT v.*, coalesce(e.logged_at <= v.logged_at + INTERVAL 60 SECOND, false) AS herald
    FROM events v ASOF LEFT JOIN errors e ON v.instrument = e.instrument AND v.period = e.period
        AND v.trace_id = e.trace_id AND v.logged_at < e.logged_at
),
usual AS (SELECT instrument, avg(CAST(herald AS INT)) AS usual FROM marked GROUP BY ALL)
SELECT instrument, event, count(*) AS n, count(*) FILTER (WHERE herald) AS n_before_error,
    count(DISTINCT (period, trace_id)) FILTER (WHERE herald) AS n_traces, avg(CAST(herald AS INT)) AS share,
    CASE WHEN any_value(usual) > 0 THEN avg(CAST(herald AS INT)) / any_value(usual) END AS lift
FROM marked JOIN usual USING (instrument)
GROUP BY ALL
