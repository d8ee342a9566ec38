WITH lines AS (
    SELECT instrument, period, epoch_us(logged_at) AS t FROM inst_lines
    UNION ALL SELECT instrument, period, epoch_us(logged_at) FROM subsys_lines
    UNION ALL SELECT instrument, period, epoch_us(logged_at) FROM tel_lines
),
sorted AS (
    SELECT instrument, period, count(t) AS n, floor(sum(t) // greatest(count(t), 1)) AS mean,
           list(t ORDER BY t) FILTER (WHERE t IS NOT NULL) AS v
    FROM lines GROUP BY ALL
),
places AS (SELECT *, (n - 1) // 4 AS a, (n - 1) % 4 AS fa, 2 * (n - 1) // 4 AS b, 2 * (n - 1) % 4 AS fb,
                  3 * (n - 1) // 4 AS c, 3 * (n - 1) % 4 AS fc FROM sorted)
SELECT instrument, period, n,
    make_timestamp(CAST(CASE WHEN n > 0 THEN mean END AS BIGINT)) AS mean_ts,
    make_timestamp(v[1]) AS min_ts,
    make_timestamp(v[a + 1] + (coalesce(v[a + 2], v[a + 1]) - v[a + 1]) * fa // 4) AS q25_ts,
    make_timestamp(v[b + 1] + (coalesce(v[b + 2], v[b + 1]) - v[b + 1]) * fb // 4) AS median_ts,
    make_timestamp(v[c + 1] + (coalesce(v[c + 2], v[c + 1]) - v[c + 1]) * fc // 4) AS q75_ts,
    make_timestamp(v[n]) AS max_ts
FROM places
