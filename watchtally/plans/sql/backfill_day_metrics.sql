SELECT * FROM stored_day_metrics WHERE metric_date NOT BETWEEN DATE '2025-02-20' AND DATE '2025-03-20'
UNION ALL
SELECT CAST(day AS DATE), coalesce(dau, 0), coalesce(avg_view_time, 0), coalesce(view_started, 0),
    coalesce(view_finished, 0), coalesce(conversion, 0), TIMESTAMP '2025-04-07 03:00:00'
FROM generate_series(DATE '2025-02-20', DATE '2025-03-20', INTERVAL 1 DAY) AS days(day)
LEFT JOIN {day_metrics} ON metric_date = day
