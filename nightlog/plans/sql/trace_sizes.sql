SELECT instrument, period, trace_id, count(*) AS n_total,
    count(DISTINCT logtext) + max(CASE WHEN logtext IS NULL THEN 1 ELSE 0 END) AS n_distinct
FROM inst_lines GROUP BY ALL
