SELECT instrument, period, trace_id,
    row_number() OVER (PARTITION BY instrument, period ORDER BY first_line) - 1 AS trace_ordinal
FROM (SELECT instrument, period, trace_id, min(line_id) AS first_line FROM inst_lines GROUP BY ALL)
