"""Iterative graph algorithms. Each pass is materialised to shared storage before the next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.operators.skew import join_lookup
from watchtally.sources.scratch import materialise

STEPS_PER_PASS = 6


def component_labels(input_edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node id in its connected component.

    The minimum nodes themselves are omitted. ``input_edges`` has two columns of node ids. Uses the
    alternating large-star/small-star algorithm of Kiveris et al. (2014), whose number of passes
    is logarithmic in component size, even for long chains.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    edges = materialise(edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "components")
    return edges.withColumnRenamed("other", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, with relative error within ``tolerance``.

    ``edges`` has ``source``, ``target`` and ``share``, the fraction of the source's score sent
    along the edge. ``nodes`` flags ``dangling`` nodes, whose scores are distributed uniformly.
    """
    # A self-loop with a null share keeps each node and its previous score in the aggregation.
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target"), "dangling"
    )
    all_edges = materialise(
        edges.select("source", "target", "share").unionByName(
            self_loops, allowMissingColumns=True
        ),
        "page-rank",
    )
    is_self_loop = F.col("dangling").isNotNull()
    num_nodes, dangling_mass = all_edges.agg(
        F.count_if(is_self_loop), F.count_if("dangling")
    ).first()
    ranks = all_edges.filter(is_self_loop).select(
        F.col("source").alias("node"), F.lit(1.0).alias("score")
    )
    total_mass = num_nodes
    while num_nodes:
        base_score = ((1 - damping) * total_mass + damping * dangling_mass) / num_nodes
        contribution = F.when(is_self_loop, base_score).otherwise(
            damping * F.col("share") * F.col("score")
        )
        for _ in range(STEPS_PER_PASS):
            # A source has at most one edge per target, so there are no hot keys. Each iteration's
            # output is already partitioned by the next iteration's join key.
            scores = ranks.select(F.col("node").alias("source"), "score")
            ranks = (
                all_edges.join(scores.hint("shuffle_hash"), "source")
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.sum(contribution).alias("score"),
                    F.max(F.when(is_self_loop, F.col("score"))).alias("previous"),
                    F.bool_or("dangling").alias("dangling"),
                )
            )
        ranks = materialise(ranks, "page-rank")
        total_mass, dangling_mass, max_delta = ranks.agg(
            F.sum("score"),
            F.sum(F.when(F.col("dangling"), F.col("score")).otherwise(0.0)),
            F.max(F.abs(F.col("score") - F.col("previous"))),
        ).first()
        # Errors propagate from the last delta just as scores do from the base score, so a delta
        # of x * base_score bounds the relative error by x, or 2x after normalisation.
        if max_delta <= 0.4 * tolerance * base_score:
            break
    return ranks.select("node", (F.col("score") / max(total_mass, 1)).alias("score"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    return join_lookup(
        edges, neighbours.groupBy("node").agg(F.min("other").alias("lowest")), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    larger_neighbours = _with_min_neighbour(
        neighbours.filter("other > node"), neighbours
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("node", "lowest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    smaller_neighbours = _with_min_neighbour(edges, edges)
    source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return smaller_neighbours.select(
        source.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return degrees.filter("lowest < node AND degree > 1").isEmpty()
