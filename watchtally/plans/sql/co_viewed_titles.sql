WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (
        SELECT DISTINCT user_id, movie_id FROM raw_events
        WHERE event_type = 'VIEW_STARTED' AND movie_id <> '' AND user_id NOT IN ('', 'guest')
    )
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_users,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM viewed AS a JOIN viewed AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience
    HAVING count(*) >= 2
)
SELECT movie_id,
    CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) AS INT) AS place,
    other_movie_id, shared_users, similarity
FROM pairs
QUALIFY place <= 10
