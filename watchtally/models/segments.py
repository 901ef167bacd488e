"""Cluster users into segments by their shares of finish, pause, like and search events."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.frames import create_local_df
from watchtally.functions.events import all_non_empty, is_event_type
from watchtally.schemas import DOUBLE, INT, LONG, build_schema
from watchtally.sources.scratch import materialise

# Clustering features: the fraction of a user's events that are of each of these types.
SHARES = {
    "finish_share": "VIEW_FINISHED",
    "pause_share": "VIEW_PAUSED",
    "like_share": "LIKED",
    "search_share": "SEARCHED",
}

CENTRE_SCHEMA = build_schema(
    build_schema(segment=INT, users=LONG), **dict.fromkeys(SHARES, DOUBLE)
)


def segment_viewers(
    events: DataFrame, model_dir: str, num_segments: int = 5
) -> DataFrame:
    """Return each user's event shares and k-means ``segment``.

    Cluster centres and sizes are written to ``model_dir``/centres. Every segment is non-empty
    unless there are fewer distinct points than ``num_segments``.
    """
    shares = [
        F.avg(is_event_type(event_type).cast("int")).alias(name)
        for name, event_type in SHARES.items()
    ]
    users = materialise(
        events.filter(all_non_empty("user_id")).groupBy("user_id").agg(*shares),
        "shares",
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))

    # Most feature vectors are duplicates, so fit on distinct points weighted by user count.
    points = materialise(users.groupBy(*SHARES).count(), "points")
    k_means = KMeans(k=num_segments, seed=1, tol=5e-3, weightCol="count")
    model = k_means.fit(
        points.withColumn("features", array_to_vector(F.array(*SHARES)))
    )
    centres = _fill_empty_clusters(
        points, [centre.tolist() for centre in model.clusterCenters()], num_segments
    )

    rows = [(segment, size, *centre) for segment, (centre, size) in enumerate(centres)]
    create_local_df(events.sparkSession, rows, CENTRE_SCHEMA).coalesce(1).write.parquet(
        f"{model_dir}/centres"
    )
    return users.withColumn(
        "segment", _nearest_centre([centre for centre, _ in centres])["segment"]
    )


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its ``segment``."""

    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (F.col(name) - value) ** 2
            for name, value in zip(SHARES, centre, strict=True)
        )

    candidates = [
        F.struct(
            squared_distance(centre).alias("distance"), F.lit(segment).alias("segment")
        )
        for segment, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))


def _fill_empty_clusters(
    points: DataFrame, centres: list[list[float]], num_segments: int
) -> list[tuple[list[float], int]]:
    """Reseed empty clusters and return (centre, user count) pairs, all with non-zero counts.

    K-means may return too few centres. In that case, the point farthest from its centre seeds a
    new cluster, repeating until there are ``num_segments`` clusters or every point has its own.
    """
    while True:
        assignments = points.withColumn("nearest", _nearest_centre(centres))
        cluster_stats = assignments.groupBy("nearest.segment").agg(
            F.sum("count").alias("users"),
            F.count("*").alias("points"),
            F.max(F.struct("nearest.distance", *SHARES)).alias("farthest"),
        )
        cluster_stats = sorted(cluster_stats.collect())
        centres = [centres[row.segment] for row in cluster_stats]
        seed_candidates = [row.farthest for row in cluster_stats if row.points > 1]
        if len(centres) == num_segments or not seed_candidates:
            return [
                (centre, row.users)
                for centre, row in zip(centres, cluster_stats, strict=True)
            ]
        centres.append(list(max(seed_candidates)[1:]))
