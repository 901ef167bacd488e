"""Deterministic identifiers and hashes that are stable across task retries."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import as_column

# Standard offset basis and prime of the 32-bit Fowler-Noll-Vo hash.
_FNV_OFFSET = 2_166_136_261
_FNV_PRIME = 16_777_619


def deterministic_uuid(*parts: Column | str) -> Column:
    """Build a UUID in version 4 format from the SHA-256 digest of ``parts``.

    A random ID would change when a task is retried after executor loss or an incomplete
    micro-batch is replayed, duplicating the event under two IDs.
    """
    digest = F.sha2(
        F.concat_ws("|", *[as_column(part).cast("string") for part in parts]), 256
    )
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )


def fnv1a(data: Column) -> Column:
    """Return the absolute value of the signed 32-bit FNV-1a hash of a binary column."""
    # Latin-1 maps each byte to the character with the same code point.
    characters = F.array_remove(F.split(F.decode(data, "ISO-8859-1"), ""), "")
    return F.aggregate(
        characters,
        F.lit(_FNV_OFFSET),
        lambda acc, byte: acc.bitwiseXOR(F.ascii(byte)) * _FNV_PRIME % 2**32,
        lambda acc: F.least(acc, 2**32 - acc),
    )


# Hash functions that common Kafka clients use to assign keys to partitions.
KEY_HASHES = {"fnv1a": fnv1a, "crc32": F.crc32}


@dataclass(frozen=True)
class Partitioner:
    """Hash partitioner for message keys. All producers of a topic must use the same settings."""

    partitions: int = 3
    key_hash: str = "fnv1a"

    def __post_init__(self):
        if self.partitions < 1 or self.key_hash not in KEY_HASHES:
            raise ValueError(
                f"a topic needs a partition or more, and a hash of {list(KEY_HASHES)}"
            )

    def partition_of(self, key: Column | str) -> Column:
        """Return the hash of the key's UTF-8 bytes modulo the number of partitions."""
        return (
            KEY_HASHES[self.key_hash](as_column(key).cast("binary")) % self.partitions
        )
