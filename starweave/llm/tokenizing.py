"""Tokenize full texts with the ``tokenizers`` library, encoding each distinct word once."""

import os
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starweave.llm import ragged
from starweave.llm.files import read_file

# Token ids are serialized as binary values of packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes of text per encoding batch, and bytes of words per tokenizer call.
BATCH_BYTES = 2 << 20
TOKENIZER_CALL_BYTES = 1 << 10

# Entry and word length limits for the per-worker cache (about 100 MB). The cache is reset after
# 8 * MAX_KNOWN_WORDS misses, so that it adapts when the language of the corpus changes.
MAX_KNOWN_WORDS = 650_000
MAX_WORD_BYTES = 48

# Lookup tables by byte value: whether a UTF-8 character with this leading byte is guaranteed not
# to be whitespace, and whether the byte is an ASCII letter or digit.
STARTS_WORD = np.arange(256) > 0x20
STARTS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False
IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])

# Fall back to encoding full texts unless this pre-tokenizes identically word by word and in full.
PROBE_TEXT = (
    "It's one, of the  12 3.45 cafés , in\n New York.\nA.\t \u00a0 \u0301x  y ( z ) "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file readable by every executor, and the end-of-document token id."""

    path: str
    end_id: int

    @classmethod
    def named(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Create a vocabulary for the file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
        return cls(f"{folder or os.environ['TOKENIZER_DIR']}/{name}", end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts for UTF-8 texts, including end ids.

        No other special tokens are added. Special token strings in a text are encoded as plain text.
        """
        ids, offsets = _get_cached_encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class CachingWordEncoder:
    """An encoder that caches token ids per word, as most text consists of previously seen words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        self._n_encoded = 0
        self._cuts_words = _splits_at_word_boundaries(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, text_offsets = ragged.unpack_binary(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets)
            if self._cuts_words
            else text_offsets
        )
        words = ragged.pack_binary(data, boundaries).dictionary_encode()
        packed_ids, offsets = ragged.unpack_binary(self._look_up(words.dictionary))
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        word_indices = words.indices.to_numpy()
        lengths = np.diff(offsets).take(word_indices)
        ids = packed_ids.view(TOKEN_ID_DTYPE).take(
            ragged.concat_ranges(offsets.take(word_indices), lengths)
        )
        return (
            ids,
            ragged.lengths_to_offsets(lengths)[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word, calling the tokenizer on cache misses."""
        if self._n_encoded > 8 * MAX_KNOWN_WORDS:
            self._known, self._n_encoded = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        self._n_encoded += len(cache_misses)
        for chunk in ragged.slice_by_size(
            [len(words[i]) for i in cache_misses], TOKENIZER_CALL_BYTES
        ):
            strings = [words[i].decode(errors="replace") for i in cache_misses[chunk]]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            has_capacity = len(self._known) < MAX_KNOWN_WORDS
            for i, encoding in zip(cache_misses[chunk], encodings):
                packed_ids[i] = array("I", encoding.ids).tobytes()
                if has_capacity and len(words[i]) <= MAX_WORD_BYTES:
                    self._known[words[i]] = packed_ids[i]
        return pa.array(packed_ids, pa.binary())


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets across which byte-level and word-level tokenizers never merge.

    These are the text boundaries, plus the offsets before a space followed by a word, a newline
    preceded by visible ASCII, and a full stop or comma preceded by a letter or digit.
    """
    candidates = np.flatnonzero(data[1:-1] <= ord(".")) + 1
    prev_byte = data.take(candidates - 1)
    byte = data.take(candidates)
    next_byte = data.take(candidates + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        ((byte == ord(" ")) & STARTS_WORD.take(next_byte))
        | ((byte == ord("\n")) & (prev_byte > 0x20) & (prev_byte < 0x7F))
        | (((byte == ord(".")) | (byte == ord(","))) & IS_ALPHANUMERIC.take(prev_byte))
    )
    # Don't split before the last byte of a text, as its lookahead byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if tokenizer.pre_tokenizer is None:
        return False
    if any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    data, offsets = ragged.unpack_binary(pa.array([PROBE_TEXT.encode()]))
    words = ragged.pack_binary(data, _find_word_boundaries(data, offsets)).to_pylist()
    return pre_tokenize(PROBE_TEXT) == [
        piece for word in words for piece in pre_tokenize(word.decode())
    ]


@lru_cache(maxsize=1)
def _get_cached_encoder(path: str) -> CachingWordEncoder:
    """Return the worker's encoder, reused across tasks.

    Tokenizer parallelism is off by default because Spark gives each worker a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(read_file(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return CachingWordEncoder(tokenizer)
