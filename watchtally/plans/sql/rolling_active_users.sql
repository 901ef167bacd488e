WITH days AS {user_days}
SELECT metric_date, count(DISTINCT user_id) FILTER (event_day = metric_date) AS dau,
    count(DISTINCT user_id) FILTER (event_day > metric_date - 7) AS wau,
    count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT event_day AS metric_date FROM days)
JOIN days ON event_day BETWEEN metric_date - 29 AND metric_date
GROUP BY metric_date
