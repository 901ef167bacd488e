SELECT metric_date, movie_id, CAST(sum(until_ms - from_ms) AS BIGINT) AS played_ms,
    count(DISTINCT user_id) AS viewers
FROM {played_pieces}
GROUP BY metric_date, movie_id
