"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchtally.frames import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key document text_id component kept n_words rule lines removed signature score clauses "
    "length ids offset start piece path paths host label words count value"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that every operator must tolerate."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words that are unlikely to appear in text from another seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeiounrstlé", k=rng.randint(3, 9))) for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, duplicates, a reused id, unusual whitespace and long text."""
    duplicate_row = (904, generate_text("twice", 70))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "one"),
        duplicate_row,
        duplicate_row,
        (None, generate_text("no id", 60)),
        (None, None),
        (905, generate_text("reused", 30)),
        (905, generate_text("id", 30)),
        (
            -7,
            "Ünï CÖDE \U0001f600 nul\x00byte \x1c\x85\r\n\n  it's 3.5% <|endoftext|> \n",
        ),
        (906, generate_text("long", 30_000)),
        (907, "w" * 20_000),
    ]


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def shingles_of(text: str | None) -> set[tuple]:
    words = tokenize_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def exact_components(texts: Sequence[str | None]) -> list[set[int]]:
    """Return the indices in each text's connected component (Jaccard similarity >= 0.75)."""
    shingle_sets = [shingles_of(text) for text in texts]
    inverted_index = defaultdict(list)
    for index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    components = [{index} for index in range(len(texts))]
    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in candidate_groups for pair in combinations(group, 2)}:
        if b not in components[a] and 4 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 3 * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return components


def sort_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
