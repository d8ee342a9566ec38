SELECT instrument, period, flag, value, count(*) AS n FROM (
    SELECT instrument, period, 'ERROR' AS flag, ERROR AS value FROM observations
    UNION ALL SELECT instrument, period, 'Aborted', Aborted FROM observations
    UNION ALL SELECT instrument, period, 'TIMEOUT', TIMEOUT FROM observations
) WHERE value IS NOT NULL GROUP BY ALL
