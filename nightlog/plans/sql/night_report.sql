WITH obs AS (
    SELECT instrument, period, CAST(START - INTERVAL 12 HOUR AS DATE) AS night, coalesce(ERROR, false) AS failed,
           epoch_us(START) AS s, CASE WHEN "END" > START THEN epoch_us("END") END AS e
    FROM observations WHERE START IS NOT NULL
),
-- Every stretch between neighbouring starts and ends is either covered as a whole or not at all.
edges AS (
    SELECT instrument, period, night, t, lead(t) OVER (PARTITION BY instrument, period, night ORDER BY t) AS next_t
    FROM (SELECT instrument, period, night, s AS t FROM obs WHERE e IS NOT NULL
          UNION SELECT instrument, period, night, e FROM obs WHERE e IS NOT NULL)
),
stretches AS (
    SELECT d.instrument, d.period, d.night, d.t, d.next_t - d.t AS length, count(o.s) > 0 AS covered,
           coalesce(bool_or(o.failed), false) AS lost
    FROM edges d LEFT JOIN obs o ON o.instrument = d.instrument AND o.period = d.period AND o.night = d.night
        AND o.s <= d.t AND o.e >= d.next_t
    WHERE d.next_t IS NOT NULL
    GROUP BY ALL
),
times AS (
    SELECT instrument, period, night, sum(length) FILTER (WHERE covered) AS observed, sum(length) FILTER (WHERE lost) AS lost,
           max(length) FILTER (WHERE NOT covered) AS gap
    FROM stretches GROUP BY ALL
)
SELECT instrument, period, night, count(*) AS n, count(*) FILTER (WHERE failed) AS n_error,
       coalesce(any_value(observed), 0) / 1e6 AS observed_s, coalesce(any_value(lost), 0) / 1e6 AS lost_s,
       coalesce(any_value(gap), 0) / 1e6 AS longest_gap_s
FROM obs LEFT JOIN times USING (instrument, period, night)
GROUP BY ALL
