"""Vectorised hashing of words and shingles into flat arrays of 64-bit hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pumphouse.llm.batches import (
    get_bytes_and_offsets,
    sizes_to_offsets,
    expand_run_indices,
)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Hashes:
    """Concatenated hashes of several texts, with offsets marking the text boundaries."""

    values: np.ndarray
    offsets: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        """Return one array of hashes per text."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


@dataclass(frozen=True)
class Words(Hashes):
    """Word hashes, with each word's byte range in the concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(seed * int(_GOLDEN_RATIO_64) % (1 << 64))
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def combine_hashes(columns) -> np.ndarray:
    """Combine arrays of well-distributed values element-wise into an order-sensitive hash."""
    combined = np.uint64(0)
    for column in columns:
        combined = combined * _GOLDEN_RATIO_64 + column
    return mix64(combined)


def read_overlapping_ints(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def _hash_byte_runs(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> Words:
    """Hash each text's runs of bytes where ``in_word`` is true, eight bytes at a time."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    chunks = read_overlapping_ints(data, "<u8")

    def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - start).astype(np.uint64)
        return mix64(
            (chunks[start] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * _GOLDEN_RATIO_64
        )

    hashes = hash_chunk(starts, ends)
    word, chunk = expand_run_indices((ends - starts - 1) >> 3)
    np.add.at(hashes, word, mix64(hash_chunk(starts[word] + 8 * chunk + 8, ends[word])))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash the words, lowercasing only A to Z."""
    data, offsets = get_bytes_and_offsets(texts)
    is_upper = data - ord("A") < 26
    is_whitespace = (data == ord(" ")) | (data - ord("\t") < 5)
    return _hash_byte_runs(data + is_upper * np.uint8(32), offsets, ~is_whitespace)


def split_terms(texts: pa.Array) -> Words:
    """Hash lowercased words without punctuation, so that reformatting does not affect them."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # In UTF-8, Latin-1 symbols start with C2, general and CJK punctuation with E2 80 and E3 80.
    symbols = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero((data[:-1] & 0xFE == 0xE2) & (data[1:] == 0x80))
    in_word[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = False
    return _hash_byte_runs(data, offsets, in_word)


def shingles(words: Hashes, width: int) -> Hashes:
    """Hash each window of ``width`` words. A shorter, non-empty text yields a single shingle."""
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    hashes = combine_hashes(
        padded[shift : len(padded) - width + shift] for shift in range(width)
    )
    run_lengths = np.stack([counts, n_words + width - counts], axis=1).ravel()
    is_shingle = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    return Hashes(hashes[is_shingle[: len(hashes)]], sizes_to_offsets(counts))
