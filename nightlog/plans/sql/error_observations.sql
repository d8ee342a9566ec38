SELECT instrument, period, trace_id, START AS start_ts, "END" AS end_ts, TIMEOUT AS is_timeout, Aborted AS is_aborted,
    TPL_ID AS tpl_id, TEL AS tel
FROM observations WHERE ERROR
