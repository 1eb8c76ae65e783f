"""Vectorized feature hashing of words, word n-grams and character n-grams for batches of texts."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_CHARACTER_GRAM = 5

_SPACE = ord(" ")
_PADDING = " " * (MAX_CHARACTER_GRAM - 1)

# Kana and common CJK ideographs. These are written without spaces, so each character counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)

# There are no letters or digits beyond the last ideograph block.
_LAST_LETTER_BLOCK_END = 0x32400

# Fibonacci hashing: odd multipliers derived from the golden ratio that mix hashes into the high bits.
_GOLDEN_32 = np.uint32(0x9E3779B1)
_GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)

_CASE_FOLD_TABLE = np.array(
    [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else _SPACE
        )
        for character in map(chr, range(_LAST_LETTER_BLOCK_END))
    ],
    np.uint32,
)


class Hashes(NamedTuple):
    """A ragged array of features for a batch of texts: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        return self.values[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the text index of each feature."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def buckets(self, bits: int) -> "Hashes":
        """Map each feature to a bucket index below ``2 ** bits``."""
        return Hashes(
            (self.values >> (8 * self.values.itemsize - bits)).astype(np.intp),
            self.bounds,
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-feature ``weights`` for each text."""
        totals = np.zeros(len(self.bounds) - 1)
        non_empty = self.counts() > 0
        totals[non_empty] = np.add.reduceat(weights, self.bounds[:-1][non_empty])
        return totals

    def runs(self, length: int) -> "Hashes":
        """Hash every n-gram of ``length`` consecutive features within each text."""
        hashes = ngram_hashes(self.values, length)
        text_indices = self.owners()
        same_text = text_indices[: len(hashes)] == text_indices[length - 1 :]
        return Hashes(
            hashes[same_text],
            np.append(0, np.cumsum(np.maximum(self.counts() - length + 1, 0))),
        )


class Characters(NamedTuple):
    """Concatenated code points of a batch of texts, padded with spaces so that no n-gram spans two texts."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        """Decode UTF-8 bytes, substituting the replacement character for invalid sequences."""
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        codes = np.frombuffer(
            _PADDING.join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        return cls(
            codes, np.cumsum([0, *(len(_PADDING) + len(text) for text in decoded)])
        )

    def folded(self) -> "Characters":
        """Convert to lowercase and replace everything except letters, marks and digits with a space."""
        return Characters(_CASE_FOLD_TABLE.take(self.codes, mode="clip"), self.bounds)

    def grams(self, lengths: range) -> Iterator[Hashes]:
        """Yield the character n-gram hashes for each of the given lengths."""
        size = self.bounds[-1]
        hashes = np.ones(size, np.uint32)
        for length in range(1, lengths.stop):
            hashes = (hashes ^ self.codes[length - 1 : length - 1 + size]) * _GOLDEN_32
            if length in lengths:
                yield Hashes(hashes, self.bounds)


class Words:
    """Word tokens of ``Characters``, split on spaces and control characters."""

    def __init__(self, characters: Characters):
        codes = characters.codes
        is_word_char = codes > _SPACE
        is_joinable = is_word_char
        if codes.max() >= _CJK_CODE_POINTS.start:
            is_joinable = is_word_char & (
                (codes < _CJK_CODE_POINTS.start) | (codes >= _CJK_CODE_POINTS.stop)
            )
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self._starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self._ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self._text_bounds = characters.bounds
        # Polynomial rolling hash: prefix sums give the hash of any substring with one subtraction.
        self._powers = np.cumprod(np.full(len(codes), _GOLDEN_64))
        self._sums = np.cumsum(codes * self._powers)

    def hashes(self) -> Hashes:
        return self._hashed(self._starts, self._ends)

    def stems(self, prefix_len: int) -> Hashes:
        """Hash the first ``prefix_len`` characters of each word, skipping shorter words.

        Prefix hashes are distinct from whole-word hashes.
        """
        starts = self._starts[self._ends - self._starts >= prefix_len]
        values, bounds = self._hashed(starts, starts + prefix_len)
        return Hashes(~values, bounds)

    def _hashed(self, starts: np.ndarray, ends: np.ndarray) -> Hashes:
        inverse_power = np.uint64(pow(int(_GOLDEN_64), -len(self._powers), 1 << 64))
        values = (
            (self._sums[ends - 1] - self._sums[starts - 1])
            * self._powers[-starts]
            * inverse_power
        )
        return Hashes(
            (values ^ (values >> 32)) * _GOLDEN_64,
            np.searchsorted(starts, self._text_bounds),
        )


class Vocabulary:
    """A fixed set of 64-bit hashes. A prefilter on the high bits rejects most non-members without a binary search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(np.asarray(hashes, np.uint64))
        bits = len(self.hashes).bit_length() + 4
        self._shift = 64 - bits
        self._seen = np.zeros(1 << bits, bool)
        self._seen[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the in-vocabulary ``values`` and their indices in ``hashes``."""
        positions = np.flatnonzero(self._seen[(values >> self._shift).view(np.int64)])
        term_ids = np.minimum(
            np.searchsorted(self.hashes, values[positions]), len(self.hashes) - 1
        )
        is_match = self.hashes[term_ids] == values[positions]
        return positions[is_match], term_ids[is_match]


def normalized_words(texts: pa.Array) -> Words:
    """Tokenize the texts into lowercase words without punctuation."""
    return Words(Characters.of(texts).folded())


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per sliding window of ``length`` 64-bit ``values``."""
    n_windows = max(len(values) - length + 1, 0)
    hashes = values[:n_windows]
    for offset in range(1, length):
        hashes = hashes * _GOLDEN_64 + values[offset : offset + n_windows]
    return hashes
