"""MinHash signatures, LSH banding and exact Jaccard comparison of a bounded number of sets."""

import math
from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.words import mix_hash

UNIVERSE_BITS = 20
GATHER_BATCH_ROWS = 1024
CHUNK_COLUMNS = 4096


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which uses two permutations instead of one per hash.

    The first permutation, sigma, scatters a set over the universe. Hash ``k`` is the minimum of the
    second permutation, pi, over the permuted set after a circular shift by ``k``. All hash values
    for an element are therefore contiguous in pi and can be fetched in a single memory read.
    """

    def __init__(
        self, num_hashes: int, seed: int = 0, universe_bits: int = UNIVERSE_BITS
    ):
        rng = np.random.default_rng(seed)
        universe = np.arange(1 << universe_bits, dtype="u4")
        self.sigma = rng.permutation(universe)
        self.pi = rng.permutation(universe)
        self._dropped_bits = np.uint64(64 - universe_bits)
        wrapped = np.concatenate([self.pi[-num_hashes:], self.pi])
        self._shifted = np.lib.stride_tricks.sliding_window_view(wrapped, num_hashes)

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature row per set of 64-bit hashes, from the largest shift down to 1."""
        signatures = np.full(
            (len(sets), self._shifted.shape[1]), len(self.pi), np.uint32
        )
        for signature, hashes in zip(signatures, sets):
            positions = self.sigma[hashes >> self._dropped_bits]
            for start in range(0, len(positions), GATHER_BATCH_ROWS):
                batch_min = self._shifted[
                    positions[start : start + GATHER_BATCH_ROWS]
                ].min(axis=0)
                np.minimum(signature, batch_min, out=signature)
        return signatures


def compute_num_bands(similarity: float, rows_per_band: int, miss_chance: float) -> int:
    """Return the band count that caps the false negative rate at ``miss_chance``.

    A false negative is a pair of sets with the given Jaccard ``similarity`` that shares no band.
    """
    collision_prob = similarity**rows_per_band
    return (
        math.ceil(math.log(miss_chance) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each signature band to a 64-bit key. Different bands never share a key."""
    keys = np.arange(
        signatures.shape[1] // rows_per_band, dtype=np.uint64
    ) << np.uint64(32)
    for row in range(rows_per_band):
        keys = mix_hash(keys, signatures[:, row::rows_per_band])
    return keys.view(np.int64)


def build_jaccard_adjacency(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Return an adjacency matrix linking non-empty sets with Jaccard similarity >= ``percent``%."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_repeat = np.zeros(len(elements) + 1, bool)
    is_repeat[1:-1] = elements[1:] == elements[:-1]
    # Only elements that appear in two or more sets get a column in the incidence matrix.
    is_shared = is_repeat[:-1] | is_repeat[1:]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]

    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for first_col in range(0, columns[-1] + 1 if len(columns) else 0, CHUNK_COLUMNS):
        start, stop = np.searchsorted(columns, [first_col, first_col + CHUNK_COLUMNS])
        incidence = np.zeros((len(sets), columns[stop - 1] - first_col + 1), np.float32)
        incidence[set_ids[start:stop], columns[start:stop] - first_col] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap, sizes)
    return (overlap > 0) & (
        100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
