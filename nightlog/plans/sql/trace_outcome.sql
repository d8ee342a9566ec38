SELECT instrument, period, trace_id,
    CASE WHEN ERROR THEN 'ERROR' WHEN Aborted THEN 'ABORT' ELSE 'STOP' END AS outcome FROM observations
