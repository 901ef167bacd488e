"""Connected components of similar texts, using an inverted index of their signatures.

1. Index each distinct text under every value of its signature. Order values by document frequency
   and apply prefix filtering: each text keeps only the prefix in which any match must appear.
2. Choose a head for each posting list: its most typical text, by summed frequency of shared
   values. The list's leader is the most typical text that shares any list with that head. Lists
   with the same leader form a group, so each candidate pair is in a common group without any
   pairs being materialised.
3. Split each group into blocks of bounded size, and link each block in memory together with the
   leader. This resolves a near-duplicate cluster of any size in linear time.
4. Compare texts not yet linked to their leader with all other blocks in the group, skipping those
   with too many unique shingles to be similar to any member.
5. Merge the equivalence classes produced by the tiles. Only the few texts in multiple classes
   connect them, so connected components runs on a graph much smaller than the full link graph.

Candidates are never capped: every pair with enough signature matches is either verified on its
full shingle sets or already connected.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.llm.arrays import (
    Ragged,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
)
from watchtally.llm.components import find_connected_components
from watchtally.llm.minhash import Scheme
from watchtally.llm.rows import join_hash_aggregates, join_key_table
from watchtally.llm.tasks import map_arrow_columns
from watchtally.llm.tiles import Tile
from watchtally.sources.scratch import materialise

BLOCK_BYTES = 1 << 19

# Per-text overhead within a block, in bytes.
_TEXT_OVERHEAD = 1 << 10
# Most groups have only a few texts, so they are packed into tiles of about this many texts.
_SMALL_TILE = 64
_MEMBER_COLUMNS = ["leader", "text_id", "text", "root"]
_TILE_RESULT_SCHEMA = (
    "leader long, text_id binary, text string, root binary, n_shingles long, "
    "shingles array<struct<shingle long, holders long>>"
)


def text_id(text: Column | str = "text") -> Column:
    """Return a 128-bit content hash that identifies a text and its exact duplicates."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_id")


def compute_signatures(df: DataFrame, scheme: Scheme) -> DataFrame:
    """Replace ``text`` with ``text_id``, ``n_shingles`` and ``signature``, then materialise."""

    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = scheme.sets(texts)
        offsets = sizes_to_offsets((shingle_sets.sizes > 0) * scheme.coordinates)
        return [
            pa.array(shingle_sets.sizes),
            to_list_array(offsets, scheme.signatures(shingle_sets).ravel()),
        ]

    schema = "n_shingles long, signature array<long>"
    signatures = map_arrow_columns(
        df.select("*", text_id()), ["text"], compute_batch, schema
    )
    return materialise(signatures, "signatures")


def with_components(
    signatures: DataFrame,
    texts: DataFrame,
    scheme: Scheme,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``signature`` with a ``component`` label shared by connected texts.

    ``signatures`` is the output of ``compute_signatures``. ``texts`` must contain every ``text``
    passed to that function, although only texts with signature collisions are used.
    """
    groups = materialise(
        _build_candidate_groups(_compute_prefixes(signatures, scheme)), "groups"
    )
    texts = texts.select(text_id(), "text").withColumn(
        "short_id", F.xxhash64("text_id")
    )
    members = (
        join_key_table(texts, groups, "short_id", "inner").drop("short_id").distinct()
    )
    links = _link_within_blocks(materialise(members, "members"), scheme, block_bytes)
    links = materialise(links, "links")
    multi_block_members = links.filter(F.col("text").isNotNull())
    if not multi_block_members.filter(_is_unlinked_to_leader()).isEmpty():
        links = links.union(
            _link_across_blocks(
                _filter_candidates(multi_block_members, scheme), scheme, block_bytes
            )
        )

    labels = find_connected_components(links.select("text_id", "root"))
    labelled = signatures.drop("signature").join(labels, "text_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "text_id"))
    return materialise(labelled, "labels")


def _compute_prefixes(signatures: DataFrame, scheme: Scheme) -> DataFrame:
    """Return each text's ``prefix`` of shared signature values and its ``typicality`` score.

    Values unique to one text sort first by rarity but cannot match, so they are dropped. The
    remaining prefix holds all shared values except the ``min_matches - 1`` most frequent, and is
    empty for most texts. Postings carry a ``short_id`` for routing only; links use full ids.
    """
    distinct = signatures.select(
        F.xxhash64("text_id").alias("short_id"), "signature"
    ).distinct()
    postings = distinct.select("short_id", F.explode("signature").alias("value"))
    shared_values = postings.groupBy("value").count().filter("count > 1")
    prefixes = (
        join_hash_aggregates(postings, shared_values, "value")
        .groupBy("short_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value"))).alias("by_rarity"),
            F.sum("count").alias("typicality"),
        )
        .withColumn("length", F.size("by_rarity") - (scheme.min_matches - 1))
        .filter("length > 0")
        .select(
            "short_id",
            "typicality",
            F.slice("by_rarity.value", 1, "length").alias("prefix"),
        )
    )
    return materialise(prefixes, "prefixes")


def _build_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Return one row per group member, with its ``short_id`` and that of its ``leader``."""
    postings = prefixes.select(
        "short_id", "typicality", F.explode("prefix").alias("value")
    )
    heads = postings.groupBy("value").agg(
        F.max(F.struct("typicality", "short_id")).alias("head"),
        F.count("*").alias("size"),
    )
    text_heads = join_hash_aggregates(
        postings, heads.filter("size > 1"), "value"
    ).select("short_id", "head")
    text_heads = materialise(text_heads.distinct(), "heads")
    # Map heads to leaders so a near-duplicate cluster is not linked once per head.
    leaders = (
        text_heads.groupBy("short_id")
        .agg(F.max("head")["short_id"])
        .toDF("head", "leader")
    )
    text_leaders = join_hash_aggregates(
        text_heads.withColumn("head", F.col("head.short_id")), leaders, "head"
    )
    member_ids = F.explode(F.array("short_id", "leader")).alias("short_id")
    return text_leaders.select("leader", member_ids).distinct()


def _is_unlinked_to_leader() -> Column:
    return F.xxhash64("root") != F.col("leader")


def _count_blocks(condition: Column, block_bytes: int) -> Column:
    """Count the blocks needed for texts matching ``condition``, at most one block per text."""
    text_bytes = F.least(
        F.octet_length("text").cast("long") + _TEXT_OVERHEAD, F.lit(block_bytes)
    )
    return F.ceil(F.sum(F.when(condition, text_bytes)) / block_bytes)


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("text_id"), block_count_col)


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1)


def _link_within_blocks(
    members: DataFrame, scheme: Scheme, block_bytes: int
) -> DataFrame:
    """Link each block together with its leader. Multi-block groups also emit each text once."""
    block_counts = members.groupBy("leader").agg(
        _count_blocks(F.lit(True), block_bytes).alias("blocks")
    )
    with_counts = join_key_table(
        members,
        materialise(block_counts.filter("blocks > 1"), "blocks"),
        "leader",
        "left",
    )
    is_leader = F.xxhash64("text_id") == F.col("leader")
    block_ids = F.when(is_leader, _all_block_ids("blocks")).otherwise(
        F.array(_assign_block("blocks"))
    )
    tiles = with_counts.fillna(1, ["blocks"]).withColumn("block", F.explode(block_ids))
    emit_text = (F.col("blocks") > 1) & (~is_leader | (F.col("block") == 0))
    link_cols = {
        "root": F.col("text_id"),
        "is_probe": F.lit(True),
        "passes_on": emit_text,
    }
    shared_tile_id = F.pmod("leader", F.lit(members.count() // _SMALL_TILE + 1))
    tile_id = F.when(F.col("blocks") > 1, F.xxhash64("leader", "block")).otherwise(
        shared_tile_id
    )
    return _link_tiles(tiles.withColumns({**link_cols, "tile": tile_id}), scheme)


def _filter_candidates(members: DataFrame, scheme: Scheme) -> DataFrame:
    """Keep members that share enough shingles with their group to possibly match another member."""
    members = members.withColumn("member", F.xxhash64("leader", "text_id"))
    # Tiles from large groups are concentrated in a few files, so repartition by member first.
    unique_counts = (
        members.repartition("member")
        .select("leader", "member", F.inline("shingles"))
        .groupBy(F.xxhash64("leader", "shingle"))
        .agg(F.sum("holders").alias("holders"), F.min("member").alias("member"))
        .filter("holders = 1")
        .groupBy("member")
        .count()
    )
    with_counts = materialise(
        members.drop("shingles").join(unique_counts, "member", "left"), "members"
    )
    size = F.col("n_shingles")
    max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    # The smaller text of a similar pair would also match a text of its own size with that overlap.
    smaller_candidates = with_counts.filter(scheme.is_enough(max_overlap, size, size))
    min_sizes = materialise(
        smaller_candidates.groupBy("leader").agg(F.min(size).alias("smallest")), "sizes"
    )
    with_min_size = join_key_table(with_counts, min_sizes, "leader", "inner")
    return with_min_size.filter(
        scheme.is_enough(max_overlap, size, F.col("smallest"))
    ).select(_MEMBER_COLUMNS)


def _link_across_blocks(
    members: DataFrame, scheme: Scheme, block_bytes: int
) -> DataFrame:
    """Compare each block of texts not linked to their leader with every block in the group."""
    block_counts = members.groupBy("leader").agg(
        _count_blocks(F.lit(True), block_bytes).alias("columns"),
        _count_blocks(_is_unlinked_to_leader(), block_bytes).alias("rows"),
    )
    with_counts = join_key_table(
        members,
        materialise(block_counts.filter("rows > 0"), "blocks"),
        "leader",
        "inner",
    )
    probes = with_counts.filter(_is_unlinked_to_leader()).withColumns(
        {"row": _assign_block("rows"), "column": F.explode(_all_block_ids("columns"))}
    )
    targets = with_counts.withColumns(
        {"row": F.explode(_all_block_ids("rows")), "column": _assign_block("columns")}
    )
    tiles = probes.withColumn("is_probe", F.lit(True)).unionByName(
        targets.withColumn("is_probe", F.lit(False))
    )
    tile_cols = {
        "tile": F.xxhash64("leader", "row", "column"),
        "passes_on": F.lit(False),
    }
    return _link_tiles(tiles.withColumns(tile_cols), scheme)


def _link_tiles(tiles: DataFrame, scheme: Scheme) -> DataFrame:
    """Set each ``root`` to the leader if linked within the tile, else to a class representative."""

    def link_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("is_stray", "ascending"), ("root", "ascending")]
        ).combine_chunks()
        shingle_sets = scheme.sets(rows["text"].chunk(0))
        emit_text = rows["passes_on"].to_numpy()
        classes = rows["root"].chunk(0).dictionary_encode()
        probes = np.flatnonzero(rows["is_probe"])
        merged = Tile(shingle_sets, scheme).merge_classes(
            classes.indices.to_numpy(), probes
        )
        return pa.table(
            {
                "leader": rows["leader"],
                "text_id": rows["text_id"],
                "text": pc.if_else(rows["passes_on"], rows["text"], None),
                "root": classes.dictionary.take(merged),
                "n_shingles": shingle_sets.sizes,
                "shingles": _count_shingles(shingle_sets, emit_text),
            }
        )

    tile_inputs = tiles.select(
        *_MEMBER_COLUMNS,
        "tile",
        "is_probe",
        "passes_on",
        _is_unlinked_to_leader().alias("is_stray")
    )
    return tile_inputs.groupBy("tile").applyInArrow(link_tile, _TILE_RESULT_SCHEMA)


def _count_shingles(shingle_sets: Ragged, mask: np.ndarray) -> pa.ListArray:
    """Count the selected sets containing each shingle, and list it under the first such set."""
    values = shingle_sets.values[np.repeat(mask, shingle_sets.sizes)]
    shingles, first_indices, counts = np.unique(
        values, return_index=True, return_counts=True
    )
    order = np.argsort(first_indices)
    offsets = np.searchsorted(
        first_indices[order], sizes_to_offsets(shingle_sets.sizes * mask)
    )
    return to_list_array(
        offsets, to_struct_array(shingle=shingles[order], holders=counts[order])
    )
