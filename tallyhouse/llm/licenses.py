"""Detect license notices at any position in a document.

A document *contains* a template if some span, at most 25% longer than the template, includes enough
of the template's word shingles. Documents are split into sliding windows with enough overlap that
every such span fits in one window. This gives a lower bound on that window's Jaccard similarity to
the template, which determines the number of MinHash bands needed to retrieve the template with high
probability.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_intersect, col, get, lit

from tallyhouse.functions.columns import quoted
from tallyhouse.llm.batches import owners, apply_text_udf
from tallyhouse.llm.license_templates import (
    LICENSE_CATEGORIES,
    LicenseTemplate,
    build_default_templates,
)
from tallyhouse.llm.minhash import compute_band_keys, compute_num_bands
from tallyhouse.llm.words import ALPHANUMERIC, hash_shingles, split_words

SHINGLE_WORDS = 3
BAND_ROWS = 2
STRIDES_PER_WINDOW = 3
FILTER_BITS = 20
HASH_BATCH_ROWS = 1024

# Limit the total template size because the index is shipped to every task.
MAX_TEMPLATE_CHARS = 8 << 20

MATCH_FIELDS = {
    "license": ("string", pa.string()),
    "terms": ("string", pa.string()),
    "containment": ("double", pa.float64()),
    "start": ("long", pa.int64()),
    "stop": ("long", pa.int64()),
}


class Match(NamedTuple):
    """A word span ``[start, stop)`` and the number of shingles ``shared`` with a template."""

    shared: int
    start: int
    stop: int


class CompiledTemplate(NamedTuple):
    """A template's distinct shingles. A match has ``needed`` of them within ``reach`` positions."""

    template: LicenseTemplate
    shingles: np.ndarray
    needed: int
    reach: int

    def best_match(self, window: np.ndarray, window_offset: int) -> Match:
        """Return the window's first span with the most template shingles, by exact comparison."""
        shingle_ids = np.searchsorted(self.shingles, window) % len(self.shingles)
        (positions,) = np.nonzero(self.shingles[shingle_ids] == window)
        positions, shingle_ids = positions.tolist(), shingle_ids[positions].tolist()
        best, span_counts, right = (0, 0, 0), Counter(), 0
        for left, position in enumerate(positions):
            while right < len(positions) and positions[right] < position + self.reach:
                span_counts[shingle_ids[right]] += 1
                right += 1
            if len(span_counts) > best[0]:
                best = (
                    len(span_counts),
                    window_offset + position,
                    window_offset + positions[right - 1] + SHINGLE_WORDS,
                )
            span_counts[shingle_ids[left]] -= 1
            if not span_counts[shingle_ids[left]]:
                del span_counts[shingle_ids[left]]
        return Match(*best)


class BandIndex:
    """A MinHash LSH index over templates of similar length that share a window size."""

    def __init__(self, templates: Sequence[CompiledTemplate], miss_chance: float):
        self.wordings = templates
        self.stride = math.ceil(
            max(t.reach for t in templates) / (STRIDES_PER_WINDOW - 1)
        )
        self.window = STRIDES_PER_WINDOW * self.stride
        self.needed = min(t.needed for t in templates)
        self.least_similarity = min(
            t.needed / (self.window + len(t.shingles) - t.needed) for t in templates
        )
        self.bands = compute_num_bands(self.least_similarity, BAND_ROWS, miss_chance)
        random_values = np.random.default_rng(0).integers(
            2**64, size=self.bands * BAND_ROWS, dtype="u8"
        )
        self._factors = random_values | np.uint64(1)
        keys = np.concatenate([self._band_keys(t.shingles) for t in templates])
        self._holders = np.argsort(keys) // self.bands
        self._keys = np.sort(keys)
        self._slots = np.unique(
            _to_filter_slots(np.concatenate([t.shingles for t in templates]))
        )

    def matches(
        self, shingles: np.ndarray, offsets: np.ndarray, candidate_positions: np.ndarray
    ) -> Iterator[tuple[int, CompiledTemplate, Match]]:
        """Yield ``(text index, template, match)`` for each verified candidate in each window."""
        for text_idx, start in self._windows(shingles, offsets, candidate_positions):
            window = shingles[start : min(start + self.window, offsets[text_idx + 1])]
            for template_idx in self.retrieve(window):
                compiled = self.wordings[template_idx]
                match = compiled.best_match(window, start - int(offsets[text_idx]))
                if match.shared >= compiled.needed:
                    yield text_idx, compiled, match

    def retrieve(self, window: np.ndarray) -> set[int]:
        """Return the indices of templates that share at least one band with the window."""
        keys = self._band_keys(window)
        starts, stops = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        key_ranges = zip(starts[starts < stops], stops[starts < stops])
        return {
            idx
            for start, stop in key_ranges
            for idx in self._holders[start:stop].tolist()
        }

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        chunks = (
            shingles[i : i + HASH_BATCH_ROWS]
            for i in range(0, len(shingles), HASH_BATCH_ROWS)
        )
        signature = np.min(
            [(chunk[:, None] * self._factors).min(axis=0) for chunk in chunks], axis=0
        )
        return compute_band_keys(signature[None], BAND_ROWS)[0]

    def _windows(
        self, shingles: np.ndarray, offsets: np.ndarray, candidate_positions: np.ndarray
    ) -> Iterable[tuple[int, int]]:
        """Return ``(text index, start)`` for windows with enough template shingles to match."""
        positions = candidate_positions[
            np.isin(_to_filter_slots(shingles[candidate_positions]), self._slots)
        ]
        text_starts = offsets[owners(offsets, positions)]
        last_starts = positions - (positions - text_starts) % self.stride
        covering_starts = last_starts[:, None] - self.stride * np.arange(
            STRIDES_PER_WINDOW
        )
        starts, counts = np.unique(
            covering_starts[covering_starts >= text_starts[:, None]], return_counts=True
        )
        starts = starts[counts >= self.needed]
        return zip(owners(offsets, starts).tolist(), starts.tolist())


class LicenseIndex:
    """A template search index with a false negative rate of at most ``miss_chance`` per template."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], percent: int, miss_chance: float
    ):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"The templates may hold {MAX_TEMPLATE_CHARS} characters in all."
            )
        words = split_words(
            pa.array([t.text for t in templates], pa.string()), ALPHANUMERIC
        )
        if (np.diff(words.offsets) < SHINGLE_WORDS).any():
            raise ValueError(f"A template needs at least {SHINGLE_WORDS} words.")
        shingles, offsets = hash_shingles(words, SHINGLE_WORDS)
        by_size = defaultdict(list)
        for template, hashes in zip(templates, np.split(shingles, offsets[1:-1])):
            distinct = np.unique(hashes)
            max_span = len(hashes) + math.ceil(len(hashes) / 4)
            min_shared = math.ceil(percent * len(distinct) / 100)
            by_size[max_span.bit_length()].append(
                CompiledTemplate(template, distinct, min_shared, max_span)
            )
        self.classes = [
            BandIndex(size_group, miss_chance) for size_group in by_size.values()
        ]
        self._is_familiar = np.zeros(1 << FILTER_BITS, bool)
        self._is_familiar[_to_filter_slots(shingles)] = True

    def contained(
        self, texts: pa.Array
    ) -> dict[int, list[tuple[CompiledTemplate, Match]]]:
        """Map each text's index to the templates it contains and the best match for each."""
        shingles, offsets = hash_shingles(
            split_words(texts, ALPHANUMERIC), SHINGLE_WORDS
        )
        (candidate_positions,) = np.nonzero(
            self._is_familiar[_to_filter_slots(shingles)]
        )
        best_by_text = defaultdict(dict)
        for band_index in self.classes:
            for text_idx, compiled, match in band_index.matches(
                shingles, offsets, candidate_positions
            ):
                _, previous = best_by_text[text_idx].get(
                    compiled.template, (compiled, match)
                )
                best = max(previous, match, key=lambda m: (m.shared, -m.start, m.stop))
                best_by_text[text_idx][compiled.template] = compiled, best
        return {
            text_idx: list(matches.values())
            for text_idx, matches in best_by_text.items()
        }

    def scan(self, texts: pa.Array) -> pa.Array:
        matches = self.contained(texts)
        result_type = pa.list_(
            pa.struct(
                {name: arrow_type for name, (_, arrow_type) in MATCH_FIELDS.items()}
            )
        )
        return pa.array(
            (
                _resolve_overlapping_matches(matches.get(row, []))
                for row in range(len(texts))
            ),
            result_type,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    percent: int = 80,
    miss_chance: float = 1e-5,
    text: str = "text",
) -> DataFrame:
    """Add each document's detected ``licenses`` and their strictest category, ``license_terms``.

    A match requires ``percent`` percent of a template's three-word shingles, ignoring case and
    punctuation. Each match has a ``license``, ``terms``, ``containment`` and the word span
    ``[start, stop)``. When templates match the same words, only the best match is reported. Null or
    empty text yields no licenses and null terms. All rows, including duplicates, and all other
    columns are preserved; existing columns with either output name are overwritten. No shuffle is
    required.
    """
    templates = build_default_templates() if templates is None else templates
    index = LicenseIndex(templates, percent, miss_chance)
    fields = ", ".join(
        f"{name} {sql_type}" for name, (sql_type, _) in MATCH_FIELDS.items()
    )
    matches = apply_text_udf(index.scan, f"array<struct<{fields}>>", col(quoted(text)))
    by_strictness = array(*map(lit, reversed(LICENSE_CATEGORIES)))
    strictest = get(array_intersect(by_strictness, col("licenses")["terms"]), 0)
    return docs.withColumn("licenses", matches).withColumn("license_terms", strictest)


def _to_filter_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - FILTER_BITS)).view(np.int64)


def _resolve_overlapping_matches(
    matches: list[tuple[CompiledTemplate, Match]],
) -> list[dict]:
    """Drop matches more than half covered by a better one and return the rest in text order.

    Licenses in the same family differ by only a few words, so matches are ranked by the number of
    matched shingles minus the number of missing ones.
    """
    selected = []
    for compiled, match in sorted(
        matches,
        key=lambda pair: (len(pair[0].shingles) - 2 * pair[1].shared, pair[0].template),
    ):
        overlaps = (
            min(match.stop, m["stop"]) - max(match.start, m["start"]) for m in selected
        )
        if 2 * max(overlaps, default=0) <= match.stop - match.start:
            containment = match.shared / len(compiled.shingles)
            record = compiled.template._asdict() | match._asdict()
            selected.append(record | {"containment": containment})
    return sorted(selected, key=lambda m: (m["start"], m["stop"]))
