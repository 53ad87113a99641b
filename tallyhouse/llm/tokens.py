"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    slice_by_text_size,
    to_utf8_buffer,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

CACHE_BYTES = 6 << 20
SLICES_PER_BATCH = 8
WORDS_PER_RUN = 32
SPACE = ord(" ")

# Concatenated token ids for several texts, and each text's offset into that array.
Encoded = tuple[np.ndarray, np.ndarray]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a local tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )


def broadcast_tokenizer(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast a tokenizer along with the byte length of each byte-level token.

    Python workers reuse the broadcast value across tasks, so it also holds per-worker caches.
    """
    byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    vocabulary = tokenizer.get_vocab()
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(added_token.content.encode())
    return spark.sparkContext.broadcast((tokenizer, byte_lengths, {}))


class WordCache:
    """Token id cache for the first ``CACHE_BYTES`` of distinct words, which covers common words."""

    def __init__(self):
        self.keep(
            pa.array([], pa.large_binary()), np.zeros(0, "<u4"), np.zeros(1, np.int64)
        )

    def keep(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        cutoff = np.searchsorted(np.cumsum(pc.binary_length(words)), CACHE_BYTES)
        self.words, self.ids, self.offsets = (
            words[:cutoff],
            ids[: offsets[cutoff]],
            offsets[: cutoff + 1],
        )


class CachingEncoder:
    """Per-task encoder that matches ``tokenizers`` output but encodes each distinct word once.

    A byte-level tokenizer always starts a new token at a space followed by a visible character.
    Texts are split at these boundaries and the words are looked up in a ``WordCache``. Other
    tokenizers fall back to encoding the whole text.

    Special-token strings are encoded as plain text unless ``special_strings`` is set.
    """

    def __init__(self, tokenizer_broadcast: Broadcast, special_strings: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._widths, caches = tokenizer_broadcast.value
        self._tokenizer.encode_special_tokens = not special_strings
        self._opens_word = _build_word_start_mask(self._tokenizer)
        self._cache = caches.setdefault(special_strings, WordCache())

    def encode(self, texts: pa.Array) -> Encoded:
        """Return concatenated token ids and per-text offsets. Texts must be valid UTF-8."""
        return next(self._encode_together([texts]))

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Encoded]]:
        """Split batches into slices and yield each slice with its encoded ``text`` column."""
        slices = (
            batch[rows]
            for batch in batches
            for rows in slice_by_text_size(batch["text"])
        )
        for slice_group in batched(slices, SLICES_PER_BATCH):
            yield from zip(
                slice_group,
                self._encode_together([batch["text"] for batch in slice_group]),
            )
        release_memory()

    def _encode_together(self, slices: list[pa.Array]) -> Iterator[Encoded]:
        words, word_offsets = zip(*map(self._split, slices))
        cache = self._cache
        dict_array = pa.concat_arrays([cache.words, *words]).dictionary_encode()
        release_memory()
        new_ids, new_offsets = self._tokenize(dict_array.dictionary[len(cache.words) :])
        ids = np.concatenate([cache.ids, new_ids])
        offsets = np.concatenate([cache.offsets[:-1], len(cache.ids) + new_offsets])
        slice_offsets = len(cache.words) + lengths_to_offsets(list(map(len, words)))
        cache.keep(dict_array.dictionary, ids, offsets)
        for (start, stop), text_bounds in zip(pairwise(slice_offsets), word_offsets):
            codes = dict_array.indices[start:stop].to_numpy()
            token_starts = offsets.take(codes)
            counts = offsets[1:].take(codes) - token_starts
            yield ids.take(concat_ranges(token_starts, counts)), lengths_to_offsets(
                counts
            )[text_bounds]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        raw, text_offsets = to_utf8_buffer(texts)
        data = np.frombuffer(raw, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_boundary[
            spaces[self._opens_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _tokenize(self, words: pa.Array) -> Encoded:
        """Encode each run of words as one text, then derive word offsets from token byte lengths."""
        raw, starts = to_utf8_buffer(words)
        data = np.frombuffer(raw + b"\0\0", np.uint8)
        joinable = (data[starts] == SPACE) & self._opens_word[data[starts + 1]]
        joinable[:-1] &= np.diff(starts) > 1
        joinable[::WORDS_PER_RUN] = False
        (run_bounds,) = np.nonzero(~joinable)
        runs = [
            self._ids_of(raw[start:stop])
            for start, stop in pairwise(starts[run_bounds].tolist())
        ]
        ids = np.concatenate([np.zeros(0, "<u4"), *runs])
        offsets = np.searchsorted(lengths_to_offsets(self._widths[ids]), starts)
        offsets[run_bounds] = lengths_to_offsets(list(map(len, runs)))
        return ids, offsets

    def _ids_of(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _build_word_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values that guarantee a preceding space starts a token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_on_spaces = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(token.rstrip or " " in token.content for token in added_tokens)
    )
    mask = np.full(256, splits_on_spaces)
    # Exclude the leading bytes of Unicode whitespace and of added tokens, which are matched first.
    mask[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False
    mask[[token.content.encode()[0] for token in added_tokens]] = False
    return mask
