SELECT instrument, TPL_ID AS tpl_id, count(*) AS n,
    count(*) FILTER (WHERE ERROR) AS n_error,
    count(*) FILTER (WHERE NOT coalesce(ERROR, false) AND Aborted) AS n_abort,
    count(*) FILTER (WHERE NOT coalesce(ERROR, false) AND NOT coalesce(Aborted, false)) AS n_stop,
    avg(SECONDS) AS mean_seconds,
    count(*) FILTER (WHERE ERROR) / count(*) AS error_rate
FROM observations GROUP BY ALL
