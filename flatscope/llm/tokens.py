"""Batch tokenization using a ``tokenizers`` file.

A byte-level BPE never merges a word with the whitespace, period or comma that follows it, so texts can
be split at those boundaries and each distinct fragment encoded only once. Plain-word fragments are
encoded by ``tiktoken`` with the file's own vocabulary, which gives the same ids five times as fast.
"""

import json
import os
import re
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# The cache uses 70 MB per Python worker. Fragments with too many bytes or ids are re-encoded in every slice.
_MEMO_BITS = 20
_CACHE_KEY_BYTES = 24
_CACHE_MAX_IDS = 11

# Odd multipliers, one for each eight bytes of a cache key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_TEXTS_PER_CALL = 256

# In UTF-8: ASCII letters, digits, common punctuation except the apostrophe, and the alphabets from U+00C0 to U+07FF.
_PLAIN_TEXT_PATTERN = r"(?:[A-Za-z0-9.,:;!?@#/_=+*()-]|[\xC3-\xDF][\x80-\xBF])+"

# Byte-level BPE pre-tokenization for plain words, assuming each has at most one leading space or newline.
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"

# In UTF-8, the second-to-last byte of any non-ASCII whitespace character is one of these.
_UNICODE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

_SENTENCE_END_PATTERN = re.compile(r"[.!?…][\"'”’)\]]*$")
_HARD_SENTENCE_END_PATTERN = re.compile(r"[\n。！？]$")


class Encoder(NamedTuple):
    """A broadcast tokenizer, with masks of the tokens that can end or follow a sentence.

    ``shared`` holds the tokenizers and a cache placeholder, but no objects from this package, which may not be
    installed on executors. It lives as long as the Python worker, so cached fragments are reused across tasks.
    """

    shared: Broadcast
    by_fragments: bool
    stops: np.ndarray
    certain_stops: np.ndarray
    spaced: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Encoder":
        """Load a tokenizer file, by default from ``TOKENIZER_DIR``. The file is only needed on the driver."""
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        decoded_tokens = tokenizer.decode_batch(
            [[token_id] for token_id in range(tokenizer.get_vocab_size())]
        )
        settings = json.loads(tokenizer.to_str())
        by_fragments = _encodes_words_independently(settings) and _merges_in_id_order(
            tokenizer, settings["model"]
        )
        word_encoding = (
            _build_tiktoken_encoding(settings["model"]) if by_fragments else None
        )
        return cls(
            spark.sparkContext.broadcast((tokenizer, word_encoding, [])),
            by_fragments,
            np.array(
                [bool(_SENTENCE_END_PATTERN.search(token)) for token in decoded_tokens]
            ),
            np.array(
                [
                    bool(_HARD_SENTENCE_END_PATTERN.search(token))
                    for token in decoded_tokens
                ]
            ),
            np.array([token.startswith(" ") for token in decoded_tokens]),
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text in a slice, without adding special tokens."""
        tokenizer, word_encoding, caches = self.shared.value
        if not self.by_fragments:
            return _split_id_lists(
                _encode_texts(tokenizer, texts), np.arange(1, len(texts))
            )
        if not caches:
            caches.append(_FragmentCache(tokenizer, word_encoding))
        fragments, text_offsets = _split_fragments(texts)
        dict_encoded = pc.dictionary_encode(fragments)
        return _split_id_lists(
            caches[0].encoded(dict_encoded.dictionary).take(dict_encoded.indices),
            text_offsets[1:-1],
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the positions in ``ids`` that directly follow the end of a sentence or line."""
        prev_ids, next_ids = ids[:-1], ids[1:]
        return (
            np.flatnonzero(
                self.certain_stops.take(prev_ids)
                | self.stops.take(prev_ids) & self.spaced.take(next_ids)
            )
            + 1
        )


class _FragmentCache:
    """A direct-mapped cache of token ids for short fragments. A slot collision evicts the existing entry."""

    def __init__(self, tokenizer: Tokenizer, word_encoding: tiktoken.Encoding):
        self._tokenizer = tokenizer
        self._words = word_encoding
        self._keys = np.zeros((1 << _MEMO_BITS, len(_HASH_MULTIPLIERS)), np.uint64)
        self._counted_ids = np.zeros((1 << _MEMO_BITS, 1 + _CACHE_MAX_IDS), ID_TYPE)

    def encoded(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``fragments``, packed as bytes."""
        keys, fits_key = _keys(fragments)
        slots = ((keys ^ (keys >> 29)) @ _HASH_MULTIPLIERS >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        is_hit = fits_key & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        entries = self._counted_ids.take(slots[is_hit], axis=0)
        cached_ids = _pack_id_lists(
            entries[:, 1:][np.arange(_CACHE_MAX_IDS) < entries[:, :1]], entries[:, 0]
        )
        misses = np.flatnonzero(~is_hit)
        new_ids = self._encoded_anew(fragments.take(misses))

        data, offsets = _bytes_and_offsets(new_ids)
        starts = offsets[:-1] // ID_TYPE.itemsize
        counts = np.diff(offsets) // ID_TYPE.itemsize
        cacheable = np.flatnonzero(fits_key[misses] & (counts <= _CACHE_MAX_IDS))
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_cache = cacheable[first_indices]
        self._keys[target_slots] = keys[misses[to_cache]]
        self._counted_ids[target_slots, 0] = counts[to_cache]
        self._counted_ids[target_slots, 1:] = _windows(
            data.view(ID_TYPE), starts[to_cache], _CACHE_MAX_IDS
        )
        return _interleave(is_hit, cached_ids, new_ids)

    def _encoded_anew(self, fragments: pa.Array) -> pa.Array:
        """Encode cache misses. Plain words are encoded as one tab-delimited text, then split on the tab token."""
        is_plain = pc.match_substring_regex(
            fragments, rf"^[ \n]?{_PLAIN_TEXT_PATTERN}$"
        ).to_numpy(zero_copy_only=False)
        word_bytes, offsets = _bytes_and_offsets(fragments.filter(is_plain))
        ids = self._words.encode_to_numpy(
            np.insert(word_bytes, offsets, ord("\t")).tobytes().decode()
        )
        is_tab = ids == ids[-1]
        plain_ids = _pack_id_lists(ids[~is_tab], np.diff(np.flatnonzero(is_tab)) - 1)
        return _interleave(
            is_plain,
            plain_ids,
            _encode_texts(self._tokenizer, fragments.filter(~is_plain)),
        )


def _encodes_words_independently(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    conflict_pattern = re.compile(rf"[\s.,]|^{_PLAIN_TEXT_PATTERN}$".encode())
    has_conflicting_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or conflict_pattern.search(token["content"].encode())
        for token in settings["added_tokens"]
    )
    return (
        is_plain_byte_level
        and settings["normalizer"] is None
        and not has_conflicting_tokens
    )


def _merges_in_id_order(tokenizer: Tokenizer, model: dict) -> bool:
    """Check whether greedily merging the adjacent pair with the lowest resulting id reproduces the file's merges."""
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or not all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    ):
        return False
    merged = ["".join(pair) for pair in model["merges"]]
    reachable = all(
        [part.value for part in tokenizer.model.tokenize(token)] == [token]
        for token in merged
    )
    return (
        reachable
        and not model["ignore_merges"]
        and all(a < b for a, b in pairwise(map(model["vocab"].get, merged)))
    )


def _build_tiktoken_encoding(model: dict) -> tiktoken.Encoding:
    """Build a ``tiktoken`` encoding from the file's byte alphabet and merges.

    Printable bytes represent themselves; the others map to consecutive code points from U+0100.
    """
    alphabet = sorted(ByteLevel.alphabet())
    printable = [ord(character) for character in alphabet if ord(character) < 256]
    char_to_byte = dict(
        zip(alphabet, printable + sorted(set(range(256)) - set(printable)), strict=True)
    )
    tokens = [*alphabet, *map("".join, model["merges"])]
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token] for token in tokens
    }
    return tiktoken.Encoding(
        "plain words",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Return the token ids of each text, packed as bytes."""
    id_lists = []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        decoded = [
            text.decode(errors="replace")
            for text in texts[start : start + _TEXTS_PER_CALL].to_pylist()
        ]
        id_lists += [
            result.ids
            for result in tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ]
    return _pack_id_lists(
        np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
        np.fromiter(map(len, id_lists), np.int64),
    )


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened fragments of all texts and each text's offset into them, ending with the total count."""
    data, offsets = _bytes_and_offsets(texts)
    positions = np.flatnonzero(data[2:] <= ord(".")) + 2
    current = data[positions]
    previous = data[positions - 1]
    at_space = (
        (current == ord(" ")) | (current == ord("\n"))
    ) & _follows_non_whitespace(data, positions)
    at_punctuation = (
        ((current == ord(".")) | (current == ord(",")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions[at_space | at_punctuation]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _follows_non_whitespace(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return whether the character before each byte position in ``places`` is definitely not whitespace."""
    previous = data[places - 1]
    is_non_whitespace = previous > ord(" ")
    multibyte = np.flatnonzero(previous >= 0x80)
    is_non_whitespace[multibyte] = ~np.isin(
        data[places[multibyte] - 2], _UNICODE_SPACE_PENULTIMATE_BYTES
    )
    return is_non_whitespace


def _keys(fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each fragment's cache key (its bytes and length as uint64 values) and whether it fits untruncated."""
    data, offsets = _bytes_and_offsets(fragments)
    lengths = np.minimum(np.diff(offsets), _CACHE_KEY_BYTES)
    keys = _windows(data, offsets[:-1], _CACHE_KEY_BYTES)
    keys *= np.tri(_CACHE_KEY_BYTES + 1, _CACHE_KEY_BYTES, -1, np.uint8).take(
        lengths, axis=0
    )
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < _CACHE_KEY_BYTES


def _windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(np.pad(values, (0, width)), width)[
        starts
    ]


def _interleave(
    condition: np.ndarray, where_true: pa.Array, where_false: pa.Array
) -> pa.Array:
    indices = (
        np.where(
            condition, np.cumsum(condition), len(where_true) + np.cumsum(~condition)
        )
        - 1
    )
    return pa.concat_arrays([where_true, where_false]).take(indices)


def _pack_id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return _to_binary_array(
        ids, np.append(0, np.cumsum(counts, dtype=np.int64)) * ID_TYPE.itemsize
    )


def _split_id_lists(id_lists: pa.Array, places: np.ndarray) -> list[np.ndarray]:
    """Flatten the id lists and split the result before each list index in ``places``."""
    data, offsets = _bytes_and_offsets(id_lists)
    return np.split(data.view(ID_TYPE), offsets[places] // ID_TYPE.itemsize)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _bytes_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
