SELECT instrument, period, count(*) FILTER (WHERE ERROR) AS n_error, count(*) AS n_rows FROM observations GROUP BY ALL
