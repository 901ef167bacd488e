"""Keeping work balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys count as hot from about this many rows on, as long as their list stays short.
HOT_KEY_ROWS = 2_000
MAX_HOT_KEYS = 10_000
# No key with clearly more rows than this is ever left to one task.
MAX_ORDINARY_ROWS = 100_000

# This many 8-byte hashes make a broadcast of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

_SAMPLE_FRACTION = 0.01

# A block of the Bloom filter has this many 64-bit words, and a key sets one bit in each of them.
_BLOCK_WORDS = 8
# At these loads a block lets about 0.002% and 85% of all other keys pass.
_KEYS_PER_BLOCK = 16
_MAX_KEYS_PER_BLOCK = 256


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, each of which one task can sort, and of hot keys, if any.

    Spreading a key over many tasks takes further shuffles, which only hot keys need to pay for.
    A job that counts a sample finds them. It decides no more than the way that a key takes:
    every row is in one of the two results, together with all others of its key.
    """
    key = f"xxhash64({', '.join(keys)})"
    sizes = rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(F.expr(key).alias("hash"))
    sizes = sizes.agg((F.count("*") / _SAMPLE_FRACTION).alias("rows"))
    hot = (
        sizes.filter(F.col("rows") >= HOT_KEY_ROWS)
        .orderBy(F.desc("rows"))
        .take(MAX_HOT_KEYS)
    )
    if not hot:
        return rows, None
    if len(hot) == MAX_HOT_KEYS and hot[-1].rows > MAX_ORDINARY_ROWS:
        is_hot = F.lit(True)
    else:
        is_hot = F.expr(f"{key} IN ({', '.join(str(row.hash) for row in hot)})")
    return rows.filter(~is_hot), rows.filter(is_hot)


def with_candidate_flag(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_candidate``, which is only false for rows whose key is surely not in ``wanted``.

    This lets an exact join or aggregation further on start from fewer rows, and shuffles none
    itself. The keys are broadcast as a Bloom filter of about five bytes for each row of ``wanted``.
    Once that has reached the size limit of broadcasts, it gradually lets more other rows pass.
    """
    count = wanted.count()
    blocks = min(count // _KEYS_PER_BLOCK + 1, MAX_BROADCAST_KEYS // 2)
    if count >= blocks * _MAX_KEYS_PER_BLOCK:
        return rows.withColumn("is_candidate", F.lit(True))
    key = F.xxhash64(*keys).alias("_key")
    block = F.pmod(F.xxhash64("_key"), F.lit(blocks))
    bits = {
        f"_word{n}": f"shiftleft(1L, int(shiftright(_key, {6 * n}) & 63))"
        for n in range(_BLOCK_WORDS)
    }
    bloom = (
        wanted.select(key)
        .groupBy(block.alias("_block"))
        .agg(*[F.expr(f"bit_or({bit}) AS {word}") for word, bit in bits.items()])
    )
    marked = rows.select("*", key).join(
        F.broadcast(bloom), block == F.col("_block"), "left"
    )
    all_set = F.expr(
        " AND ".join(f"({word} & {bit}) != 0" for word, bit in bits.items())
    )
    is_candidate = F.col("_block").isNotNull() & all_set
    return marked.select(*rows.columns, is_candidate.alias("is_candidate"))


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The candidates among ``rows``: all whose key is in ``wanted``, and perhaps others."""
    return (
        with_candidate_flag(rows, wanted, keys)
        .filter("is_candidate")
        .drop("is_candidate")
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most one row per key.

    Adaptive execution broadcasts the table if it measures small, and otherwise splits a hot
    key's rows over many tasks. It only splits when both sides come straight from a shuffle,
    which a table aggregated by the same keys does not. Joining on a hash of the keys as well
    gives each side a shuffle of its own.

    It goes by compressed sizes and so overlooks a heap of identical rows. Aggregate those first.
    """
    route = F.xxhash64(*keys)
    joined = rows.withColumn("_route", route).join(
        table.withColumn("_route", route), ["_route", *keys], how
    )
    return joined.drop("_route")
