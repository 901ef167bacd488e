"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import functools
import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from watchtally.llm.arrays import Ragged, concat_ranges

# Each distinct word is looked up once per slice, so larger slices need fewer lookups overall.
SLICE_BYTES = 1 << 22

_MAX_REMEMBERED = 600_000
_MAX_CACHED_WORD_LENGTH = 40

_OTHER, _BLANK, _PUNCTUATION, _ALPHANUMERIC = range(4)
_BYTE_KINDS = bytes(
    _BLANK * (char in " \n")
    + _PUNCTUATION * (char in string.punctuation)
    + _ALPHANUMERIC * (char in string.ascii_letters + string.digits)
    for char in map(chr, range(256))
)
# Whether a byte is guaranteed to start a non-whitespace character in UTF-8.
_STARTS_VISIBLE_CHAR = bytes(
    0x20 < b < 0x7F or 0xC2 < b < 0xE1 or b > 0xE3 for b in range(256)
)

# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]
# Latin, Greek and Cyrillic end here; all current Unicode versions agree on their letters.
_END_OF_STABLE_LETTERS = "\u0530"


def get_vocabulary_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return a vocabulary's path on every executor; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(texts: pa.Array, vocabulary: str, end_id: int) -> Ragged:
    """Return the token ids of each full text plus ``end_id``, as unsigned 32-bit integers."""
    ids = _get_encoder(vocabulary).encode(texts.fill_null(""))
    terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
    return Ragged(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word and produces identical output.

    A byte-level tokenizer pre-tokenizes text with a fixed regex and encodes each part separately.
    This class splits texts only where that regex always would, and passes plain words, which it
    never splits, directly to the tokenizer's model. Texts are encoded unsplit if they contain a
    special token or use any other kind of tokenizer.
    """

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # The cache uses Arrow arrays, which need a fraction of the memory of Python objects.
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_binary())
        self._may_cut = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        raw = Ragged.of_bytes(texts)
        splits = self._cuts(texts, raw)
        buffers = pa.py_buffer(splits), pa.py_buffer(raw.values)
        parts = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *buffers
        ).dictionary_encode()
        ids = Ragged.of_bytes(self._encode_parts(parts.dictionary).take(parts.indices))
        return Ragged(
            ids.values.view("<u4"),
            ids.offsets[np.searchsorted(splits, raw.offsets)] // 4,
        )

    def _cuts(self, texts: pa.Array, raw: Ragged) -> np.ndarray:
        is_split = np.zeros(len(raw.values) + 1, bool)
        if self._may_cut:
            data = raw.values.tobytes()
            kinds = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
            is_visible = np.frombuffer(data.translate(_STARTS_VISIBLE_CHAR), bool)
            # Always split where punctuation follows an alphanumeric, or whitespace follows either.
            is_split[1:-1] = (kinds[1:] < kinds[:-1]) & (kinds[1:] != _OTHER)
            # A space before a visible character always starts a new part.
            is_split[:-2] |= (raw.values[:-1] == ord(" ")) & is_visible[1:]
            for special_token in self._specials:
                text_indices = np.flatnonzero(pc.match_substring(texts, special_token))
                is_split[
                    concat_ranges(raw.offsets[text_indices], raw.sizes[text_indices])
                ] = False
        is_split[raw.offsets] = True
        return np.flatnonzero(is_split)

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Return the token ids of each part as bytes, using the cache. Parts must be distinct."""
        indices = pc.index_in(self._words, parts)
        cached_ids = self._word_ids.filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(parts)), hits)
        words = parts.take(misses)
        ids = pa.array(map(self._encode_part, words.to_pylist()), pa.large_binary())
        self._remember(words, ids)
        return pa.concat_arrays([cached_ids, ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # The most recently added words are the rarest, so evict them first.
        n_retained = (
            _MAX_REMEMBERED * 3 // 4
            if len(self._words) > _MAX_REMEMBERED
            else len(self._words)
        )
        is_cacheable = pc.less_equal(pc.utf8_length(words), _MAX_CACHED_WORD_LENGTH)
        self._words, self._word_ids = (
            pa.concat_arrays([self._words[:n_retained], words.filter(is_cacheable)]),
            pa.concat_arrays([self._word_ids[:n_retained], ids.filter(is_cacheable)]),
        )

    def _encode_part(self, part: str) -> bytes:
        letters = part.removeprefix(" ")
        if (
            self._may_cut
            and letters.isalpha()
            and max(letters) < _END_OF_STABLE_LETTERS
        ):
            byte_level_text = (
                part.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(part, add_special_tokens=False).ids
        return array("I", ids).tobytes()


@functools.lru_cache(maxsize=1)
def _get_encoder(vocabulary: str) -> CachingEncoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return CachingEncoder(vocabulary)
