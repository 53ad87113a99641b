"""Vectorised word splitting and shingle hashing for batches of text."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps matching bytes to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Separators are ASCII, so UTF-8 text can be split into words without decoding.
NON_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_mask(rb"[0-9a-z\x80-\xFF]")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Lowercase A-Z and split texts into maximal runs of ``word_bytes``. Nulls produce no words."""
    data, text_offsets = to_utf8_buffer(texts)
    data = data.lower()
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_data = np.frombuffer(data, np.uint8)[is_word_byte]
    words = to_binary_array(
        word_data,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_data)),
    )
    dict_array = words.dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    return TokenizedTexts(dict_array.dictionary, dict_array.indices.to_numpy(), offsets)


def mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix a value into each 64-bit hash using the SplitMix64 finalizer."""
    state = state + values
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(factor)
    return state ^ (state >> np.uint64(31))


def hash_shingles(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word shingle, in text order, and per-text offsets.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.diff(words.offsets)
    # Zero-pad between texts so that short texts still fill one shingle.
    starts = lengths_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[words.codes]
    state = np.zeros(starts[-1], np.uint64)
    for step in range(shingle_size):
        state = mix_hash(state, padded[step : step + len(state)])
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return state[concat_ranges(starts[:-1], shingle_counts)], lengths_to_offsets(
        shingle_counts
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes, splitting words on whitespace."""
    hashes, offsets = hash_shingles(split_words(texts, NON_SPACE), shingle_size)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return np.split(
        hashes[unique_indices], np.searchsorted(unique_indices, offsets[1:])
    )[:-1]
