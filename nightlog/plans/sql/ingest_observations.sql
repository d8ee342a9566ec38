WITH k AS (SELECT *, count(*) OVER (PARTITION BY instrument, period, trace_id) AS c FROM observations)
SELECT instrument, period, trace_id, START AS start_ts, "END" AS end_ts, TIMEOUT AS is_timeout, system, procname,
    TPL_ID AS tpl_id, ERROR AS is_error, Aborted AS is_aborted, SECONDS AS seconds, TEL AS tel
FROM k WHERE c = 1 AND instrument IS NOT NULL AND period IS NOT NULL AND trace_id IS NOT NULL
