"""Reports on viewing: titles, playbacks, sessions and searches."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators import daily, overlap, playback, sessions, titles, traffic
from watchtally.sources.inputs import read_events
from watchtally.sources.scratch import materialise


def title_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's views, viewers, conversion, watch time, likers and peak day."""
    return titles.build_scorecard(read_events(spark, data_dir))


def top_ten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and best rank of each title's streaks in the daily top ten."""
    return titles.find_top_title_streaks(daily.top_movies(read_events(spark, data_dir)))


def title_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewer drop-off for each title in five-minute buckets."""
    return titles.dropoff(read_events(spark, data_dir))


def rank_titles_by_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by how likely viewers are to reach them through title-to-title transitions."""
    return titles.rank_by_transitions(read_events(spark, data_dir))


def co_viewed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar titles for each title, ranked by audience overlap."""
    viewed_titles = overlap.viewed_titles(read_events(spark, data_dir))
    return overlap.find_similar_titles(materialise(viewed_titles, "viewed"))


def playback_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count state transitions to check that playbacks follow the start, pause, finish sequence."""
    return playback.transitions(read_events(spark, data_dir))


def playback_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the playback-level conversion funnel (start, finish, like) per day and device."""
    return playback.compute_funnel(read_events(spark, data_dir))


def played_time_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum play time per title and day, excluding pauses and including unfinished playbacks."""
    return playback.sum_play_time(
        playback.get_play_intervals(read_events(spark, data_dir))
    )


def concurrent_playback_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent playbacks per day for capacity planning."""
    return playback.concurrency_peaks(
        playback.get_play_intervals(read_events(spark, data_dir))
    )


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one row per user and player session."""
    return sessions.session_summaries(read_events(spark, data_dir))


def view_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily watch time percentiles, which are more robust to outliers than the mean."""
    return playback.watch_time_percentiles(read_events(spark, data_dir))


def search_to_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search-to-view conversion and time to view within a 30-minute window."""
    return traffic.search_conversion(read_events(spark, data_dir))
