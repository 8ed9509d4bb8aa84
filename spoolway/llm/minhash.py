"""MinHash LSH banding over sets of shingle hashes, and exact Jaccard verification of the candidates."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spoolway.operators.batches import mix64

_COLUMNS_PER_BATCH = 4096


class Banding(NamedTuple):
    """LSH banding parameters. Two sets collide if all ``rows`` min-hashes match in any of the ``bands``."""

    bands: int
    rows: int

    @staticmethod
    def tuned(similarity: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding whose collision probability at ``similarity`` is at least ``recall``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if Banding(bands, rows).recall(similarity) >= recall:
                    return Banding(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band keys per non-empty set. Sets are stored contiguously, starting at ``offsets``."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        multipliers = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        keys = np.empty((len(offsets), self.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            key = np.full(len(offsets), band << 32, np.uint64)
            for multiplier in band_multipliers:
                key = mix64(key + np.minimum.reduceat(values * multiplier, offsets))
            keys[:, band] = key
        return keys.view(np.int64)


def jaccard_matrix(sets: pa.ListArray) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of non-empty sets using incidence matrix products."""
    sizes = np.diff(sets.offsets.to_numpy())
    items = sets.flatten().to_numpy()
    order = np.argsort(items)
    items = items[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_run_start = np.concatenate([[True], items[1:] != items[:-1], [True]])
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1
    set_indices = set_indices[is_shared]
    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    for first_column in range(
        0, columns[-1] + 1 if len(columns) else 0, _COLUMNS_PER_BATCH
    ):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _COLUMNS_PER_BATCH]
        )
        incidence = np.zeros(
            (len(sizes), columns[end - 1] + 1 - first_column), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - first_column] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum (min-hash) of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
