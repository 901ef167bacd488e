"""Tests for vectorized word splitting and tokenization against pure Python and the reference tokenizer."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import generate_text, shingles_of, tokenize_words
from watchtally.llm import tokens
from watchtally.llm.tasks import map_arrow_columns, slice_batches
from watchtally.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, Words

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!<|>aZs7éßЖ中  \u0085\x00\x1c\U0001f600",
    "  ",
    "'ll",
    "longerword",
]
TEXTS = st.lists(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=30).map(
        "".join
    )
    | st.text(),
    max_size=5,
)


@pytest.mark.parametrize(
    "separators, pattern",
    [
        (WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
        (NON_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white-space", "non-alphanumeric"],
)
@settings(deadline=None)
@given(TEXTS)
def test_words_match_regex_and_hash_consistently(separators, pattern, texts):
    words = Words(pa.array(["cut off", *texts]).slice(1), separators)
    expected = [tokenize_words(text, pattern) for text in texts]
    word_indices = np.arange(words.firsts[-1])
    actual = words.strings(word_indices).to_pylist()
    hashes = words.run_hashes(word_indices, 1).tolist()
    assert words.counts.tolist() == list(map(len, expected))
    assert actual == sum(expected, [])
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.text("aB \n", max_size=60), min_size=2, max_size=2))
def test_shingle_set_sizes_and_overlap_match_reference(texts):
    actual_a, actual_b = (
        set(row.tolist()) for row in Words(pa.array(texts)).shingle_sets(5).rows()
    )
    expected_a, expected_b = map(shingles_of, texts)
    assert (len(actual_a), len(actual_b)) == (len(expected_a), len(expected_b))
    assert len(actual_a & actual_b) == len(expected_a & expected_b)


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_word_cache_does_not_change_token_ids(token_ids, texts):
    ids = tokens.encode(pa.array(texts, pa.string()), tokens.get_vocabulary_path(), 2)
    assert [row.tolist() for row in ids.rows()] == [
        [*token_ids(text), 2] for text in texts
    ]


def test_letter_fast_path_matches_reference_tokenizer(token_ids):
    texts = [f" a{char}{char}s" for char in map(chr, range(0x600))]
    ids = tokens.CachingEncoder(tokens.get_vocabulary_path()).encode(pa.array(texts))
    assert [row.tolist() for row in ids.rows()] == list(map(token_ids, texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_under_cache_eviction(
    sample_documents, monkeypatch, name
):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED", 50)
    path = tokens.get_vocabulary_path(name)
    encoder = tokens.CachingEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for _, text in sample_documents[:20]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).values.tolist() == expected


def test_memory_per_cached_word_is_bounded():
    encoder = tokens.CachingEncoder(tokens.get_vocabulary_path())
    text = generate_text("many words", 30_000)
    texts = pa.array([text])
    num_distinct_words = len(set(text.split()))
    encoder.encode(pa.array(["warm up"]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 60 * num_distinct_words


@pytest.mark.parametrize("own_limit, most", [(None, 5_000_000), ("1m", 1_500_000)])
def test_arrow_batch_size_is_bounded_for_long_texts(spark, own_limit, most):
    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    docs = session.range(2_000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )

    def get_batch_bytes(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([texts.get_total_buffer_size()] * len(texts))]

    sizes = [
        size
        for (size,) in map_arrow_columns(
            docs, ["text"], get_batch_bytes, "size long"
        ).collect()
    ]
    assert len(sizes) == 2_000 and max(sizes) < most


def test_slice_batches_bounds_size_without_splitting_rows():
    texts = [None, "x" * 1_000, *["y" * 30] * 20, ""]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist() for chunk in slice_batches([batch], "text", 100)
    ]
    assert sum(chunks, []) == texts and max(map(len, chunks)) <= 3
