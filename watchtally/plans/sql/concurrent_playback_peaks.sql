WITH changes AS (
    SELECT metric_date, unnest([from_ms, until_ms]) AS at_ms, unnest([1, -1]) AS change
    FROM {played_pieces}
), loads AS (
    SELECT *, CAST(sum(change) OVER (PARTITION BY metric_date ORDER BY at_ms) AS BIGINT) AS load
    FROM changes
)
SELECT metric_date, max(load) AS peak_playbacks, first(at_ms ORDER BY load DESC, at_ms) AS peak_at_ms
FROM loads
GROUP BY metric_date
