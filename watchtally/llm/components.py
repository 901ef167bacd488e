"""Merge overlapping equivalence classes of texts into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.llm.rows import join_key_table
from watchtally.llm.tasks import ship_library
from watchtally.operators.graphs import component_labels
from watchtally.sources.scratch import materialise

MAX_EDGES_PER_BATCH = 500_000


def find_connected_components(
    members: DataFrame, at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Return the ``component`` of each ``text_id``, given the ``root`` of each class it is in.

    A text in multiple classes creates edges between their roots. Each task first compresses paths
    in memory, about ``at_once`` edges at a time, to reduce the number of distributed iterations.
    """
    ship_library(members.sparkSession)
    classes = members.groupBy("text_id").agg(
        F.sort_array(F.collect_set("root")).alias("roots")
    )
    classes = materialise(classes, "classes").withColumn("root", F.col("roots")[0])
    edges = classes.select("root", F.explode("roots").alias("other")).filter(
        "other != root"
    )
    n_partitions = edges.count() // at_once + 1

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= at_once:
                yield _to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    star_edges = edges.coalesce(n_partitions).mapInArrow(
        compress_paths, "root binary, other binary"
    )
    labelled = join_key_table(
        classes, component_labels(star_edges).toDF("root", "component"), "root", "left"
    )
    return labelled.select(
        "text_id", F.coalesce("component", "root").alias("component")
    )


def _to_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return edges that link each node directly to the smallest node in its component."""
    endpoints = pa.concat_arrays(
        [batch.column(side) for side in (0, 1) for batch in edge_batches]
    )
    nodes = endpoints.unique().sort()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        lower, higher = np.sort([parent[src], parent[dst]], axis=0)
        np.minimum.at(parent, higher, lower)
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch({"root": nodes.take(parent), "other": nodes})
