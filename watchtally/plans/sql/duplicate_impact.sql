WITH once AS (SELECT DISTINCT * EXCLUDE (stored_at) FROM raw_events),
    raw AS {day_summaries},
    clean AS (WITH raw_events AS (SELECT * FROM once) SELECT * FROM {day_summaries})
SELECT metric_date,
    raw.processed_records AS records_raw, clean.processed_records AS records_clean,
    raw.view_started AS started_raw, clean.view_started AS started_clean,
    raw.conversion AS conversion_raw, clean.conversion AS conversion_clean,
    raw.movie_id AS top_title_raw, clean.movie_id AS top_title_clean
FROM raw JOIN clean USING (metric_date)
