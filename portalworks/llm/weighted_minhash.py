"""Weighted MinHash signatures and weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from portalworks.llm.arrays import splitmix64

_ELEMENT_BATCH_SIZE = 256


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, 2010), with the samples hashed into LSH bands.

    Two sets collide on a sample with probability equal to their weighted Jaccard similarity ``s``,
    so they share a band with probability ``1 - (1 - s ** rows) ** bands``.
    """

    def __init__(self, bands: int, rows: int, seed: int = 0) -> None:
        self._bands = bands
        # Multiplying an element's hash by an odd constant substitutes for a per-element random draw.
        self._factors = (
            np.random.default_rng(seed).integers(
                0, 2**64, (5, bands * rows, 1), np.uint64
            )
            | 1
        )

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sample's element and quantised weight. The set must be non-empty."""
        sample_indices = np.arange(self._factors.shape[1])
        min_log_a = np.full(len(sample_indices), np.inf)
        samples = np.zeros(len(sample_indices), np.uint64)
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            batch_slice = slice(start, start + _ELEMENT_BATCH_SIZE)
            draws = (
                (self._factors * elements[batch_slice] >> 41)
                .view(np.int64)
                .astype(np.float32)
            )
            uniform = (draws + 0.5) * 2.0**-23
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            level = np.floor(np.log(weights[batch_slice], dtype=np.float32) / r + beta)
            log_a = np.log(c) - r * (level - beta + 1)
            min_indices = log_a.argmin(axis=1)
            candidates = elements[batch_slice][min_indices] + level[
                sample_indices, min_indices
            ].astype(np.int64).view(np.uint64)
            samples = np.where(
                log_a[sample_indices, min_indices] < min_log_a, candidates, samples
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_indices, min_indices])
        return splitmix64(samples * self._factors[0, :, 0])

    def bands(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (
            self.samples(elements, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )


class Vector(NamedTuple):
    """A weighted set that stores its ``total`` weight but only the elements shared with other sets, in sorted order."""

    total: float
    elements: np.ndarray
    weights: np.ndarray

    SCHEMA = "STRUCT<total: DOUBLE, elements: BINARY, weights: BINARY>"

    def to_row(self) -> tuple:
        return self.total, self.elements.tobytes(), self.weights.tobytes()

    @classmethod
    def from_column(cls, column: pa.Array | pa.ChunkedArray) -> list["Vector"]:
        return [
            cls(
                row["total"],
                np.frombuffer(row["elements"], np.uint64),
                np.frombuffer(row["weights"], np.float64),
            )
            for row in column.to_pylist()
        ]

    def similarity(self, other: "Vector") -> float:
        """Return the weighted Jaccard similarity: the sum of element-wise minimum weights over the sum of maximums."""
        _, self_indices, other_indices = np.intersect1d(
            self.elements, other.elements, assume_unique=True, return_indices=True
        )
        intersection = np.minimum(
            self.weights[self_indices], other.weights[other_indices]
        ).sum()
        return intersection / (self.total + other.total - intersection)
