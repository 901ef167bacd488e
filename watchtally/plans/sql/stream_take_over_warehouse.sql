WITH store AS (
    SELECT * FROM raw_events
    UNION ALL BY NAME
    SELECT m.* EXCLUDE (event_day)
    FROM {decode_messages} AS m
    LEFT JOIN consumer_offsets AS o ON o.partition_id = m.partition_id AND group_name = 'store_loader'
    WHERE message_offset >= coalesce(next_offset, 0)
)
SELECT * FROM (
    WITH raw_events AS (SELECT * FROM store),
    origins AS (
        SELECT event_day AS metric_date, count(stored_at) AS imported,
            count(message_offset) AS streamed
        FROM {events} GROUP BY ALL
    ), cohorts AS (
        SELECT cohort_date AS metric_date, max(cohort_size) AS members,
            max(returning_users) FILTER (days_since = 1) AS d1,
            max(returning_users) FILTER (days_since = 7) AS d7
        FROM {retention_cohorts} GROUP BY ALL
    )
    SELECT metric_date, imported, streamed, dau, avg_view_time, conversion, movie_id AS top_title,
        view_count AS top_views, coalesce(members, 0) AS cohort_size, coalesce(d1, 0) AS d1_users,
        coalesce(d7, 0) AS d7_users
    FROM origins
    JOIN {day_metrics} USING (metric_date)
    LEFT JOIN (SELECT * FROM {top_movies_daily} WHERE place = 1) USING (metric_date)
    LEFT JOIN cohorts USING (metric_date)
)
