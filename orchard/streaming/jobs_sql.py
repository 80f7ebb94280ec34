"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs."""

_DISTINCT = "SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM movie_ratings"
_DELAY = "(epoch_us(loaded_at) - epoch_us(rated_at))"

STREAMING_MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_viewers, avg(rating) AS mean_rating
FROM (SELECT user_id, movie_id, avg(rating) AS rating
      FROM ({_DISTINCT}) WHERE rating IS NOT NULL GROUP BY user_id, movie_id)
GROUP BY movie_id
"""

STREAMING_DAILY_RATINGS_SQL = f"""
SELECT CAST(date_trunc('day', rated_at AT TIME ZONE 'UTC') AS DATE) AS day,
       count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM ({_DISTINCT})
WHERE rated_at IS NOT NULL AND {_DELAY} <= 86400000000
GROUP BY 1
"""

STREAMING_LATE_ROWS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, loaded_at,
       CASE WHEN rated_at IS NULL THEN 'no_event_time' ELSE 'late' END AS reason,
       CAST(floor({_DELAY} / 1000000) AS BIGINT) AS delay_seconds
FROM ({_DISTINCT})
WHERE rated_at IS NULL OR {_DELAY} > 86400000000
"""

# The shortest of 2, 4, 8, ... days that covers a delay, found by trying them all.
LATE_ROWS_DAILY_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('day', loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_day, window_days, count(*) AS n_rows
FROM (SELECT loaded_at, (SELECT min(CAST(pow(2, i) AS BIGINT)) FROM range(1, 25) r(i) WHERE {_DELAY} <= CAST(pow(2, i) AS BIGINT) * 86400000000) AS window_days
      FROM ({_DISTINCT}) WHERE {_DELAY} > 86400000000)
GROUP BY 1, 2
"""

STREAMING_TRENDING_MOVIES_SQL = f"""
WITH W AS (
  SELECT CAST(date_trunc('week', rated_at AT TIME ZONE 'UTC') AS DATE) AS week_start, movie_id, count(DISTINCT user_id) AS n_viewers
  FROM movie_ratings WHERE {_DELAY} <= 86400000000 GROUP BY 1, 2),
R AS (SELECT W.*, W.n_viewers - coalesce(b.n_viewers, 0) AS rise
      FROM W LEFT JOIN W b ON b.movie_id = W.movie_id AND b.week_start = W.week_start - 7)
SELECT week_start, movie_id, n_viewers, rise, CAST(row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, movie_id) AS INTEGER) AS rank
FROM R WHERE rise > 0 QUALIFY rank <= 10
"""
