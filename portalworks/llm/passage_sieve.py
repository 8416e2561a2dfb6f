"""A compact prefilter over a whole benchmark that finds candidate passage positions with no false negatives.

Only an item's q-samples, its consecutive non-overlapping q-grams, are indexed. An edit changes at most one
sample, so a window of ``n`` samples retains ``n - k`` after ``k`` edits, close together and within one band of
diagonals (Sutinen and Tarhio, 1995). Common phrases also pass this test, so a second filter requires the
surrounding half-length grams, hashed to one byte each, to reach the q-gram lemma threshold.
"""

import numpy as np
import pyarrow as pa

from portalworks.llm.arrays import ngram_hashes, offsets_to_row_indices, ranges, unpack
from portalworks.llm.passage_search import QGramIndex

SAMPLE_SCHEMA = (
    "q INT, least_samples INT, samples BINARY, least_grams INT, grams BINARY"
)
_MIN_MATCHING_SAMPLES = 3
_COUNT_BATCH_SIZE = 1 << 12
# Prime, so that bands from different sections rarely collide.
_NUM_COUNTERS = 4_194_301


def sample_qgrams(
    characters: np.ndarray, window: int, max_edits: int, max_q: int
) -> dict[str, int | bytes]:
    """Return a section's ``SAMPLE_SCHEMA`` row, using the largest q that leaves enough samples per window after edits."""
    for q in range(min(max_q, window), 0, -1):
        samples_per_window = (
            window if window == len(characters) else window - q + 1
        ) // q
        if samples_per_window - max_edits >= min(_MIN_MATCHING_SAMPLES, max_edits + 1):
            break
    return {
        "q": q,
        "least_samples": samples_per_window - max_edits,
        "samples": ngram_hashes(characters, q)[::q].tobytes(),
        "least_grams": window + 1 - _ceil_half(q) * (max_edits + 1),
        "grams": _hash_short_grams(characters, q).tobytes(),
    }


class PassagePrefilter:
    """Index of sections' ``SAMPLE_SCHEMA`` rows, for windows of up to ``window`` characters and ``max_edits`` edits."""

    def __init__(self, sections: pa.Table, window: int, max_edits: int) -> None:
        hashes, offsets = unpack(sections["samples"], np.uint64)
        section_ids = offsets_to_row_indices(offsets).astype(np.int32)
        q_values = sections["q"].to_numpy()[section_ids]
        positions = ranges(0, np.diff(offsets)).astype(np.int32) * q_values
        self._tables = [
            QGramIndex(
                hashes[q_values == q],
                section_ids[q_values == q],
                positions[q_values == q],
                q,
            )
            for q in np.unique(q_values).tolist()
        ]
        self._grams, self._first_grams = unpack(sections["grams"])
        self._least_samples = sections["least_samples"].to_numpy()
        self._least_grams = sections["least_grams"].to_numpy()
        self._window = window
        self._budget = max_edits
        self._span = int(positions.max()) + window + 1

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Return an array with rows (section, text position). Every match of a section covers one of its positions."""
        results = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            grams = _hash_short_grams(text, table.q)
            for sections, diagonals, positions in table.hits(
                text, self._window + self._budget
            ):
                offsets = positions - diagonals
                seed_hits = self._leaders(sections, diagonals, offsets, len(text))
                for start in range(0, len(seed_hits), _COUNT_BATCH_SIZE):
                    batch = seed_hits[start : start + _COUNT_BATCH_SIZE]
                    batch = batch[
                        self._have_enough_grams(
                            grams, sections[batch], offsets[batch], positions[batch]
                        )
                    ]
                    results.append(np.stack([sections[batch], positions[batch]]))
        return np.hstack(results)

    def _leaders(
        self,
        sections: np.ndarray,
        diagonals: np.ndarray,
        offsets: np.ndarray,
        text_length: int,
    ) -> np.ndarray:
        """Return the indices of hits that are followed by enough other hits in the same window and band."""
        half_band = self._budget + 1
        upper_bands = (
            sections * ((text_length + self._span) // half_band + 2)
            + (diagonals + self._span) // half_band
            + 1
        )
        # Most hits are alone in their band, so drop them before sorting. Counter collisions can only overcount.
        min_samples = self._least_samples[sections]
        buckets = upper_bands % _NUM_COUNTERS
        counts = np.bincount(buckets, minlength=_NUM_COUNTERS)
        hits = np.flatnonzero(
            counts[buckets]
            + counts.take([buckets - 1, buckets + 1], mode="wrap").max(0)
            >= min_samples
        )
        # Sort hits by band, then by sample offset. Keys from different bands are more than a window apart.
        keys = np.concatenate(
            [upper_bands[hits], upper_bands[hits] - 1]
        ) * self._span + np.tile(offsets[hits], 2)
        order = np.argsort(keys)
        keys, hits = keys[order], np.tile(hits, 2)[order]
        last_indices = np.arange(len(keys)) + min_samples[hits] - 1
        return np.unique(
            hits[
                (last_indices < len(keys))
                & (keys.take(last_indices, mode="clip") - keys < self._window)
            ]
        )

    def _have_enough_grams(
        self,
        grams: np.ndarray,
        sections: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Check whether a window around each hit reaches the lemma's threshold on diagonals within the edit budget."""
        window = self._window
        radius = self._window + self._budget
        section_grams = self._grams.take(
            self._first_grams[sections] + offsets + np.c_[-window:window], mode="clip"
        )
        text_grams = grams.take(positions + np.c_[-radius:radius], mode="clip")
        is_shared = np.zeros(section_grams.shape, bool)
        for lane in range(2 * self._budget + 1):
            is_shared |= section_grams == text_grams[lane : lane + 2 * window]
        prefix_sums = is_shared.cumsum(axis=0, dtype=np.int32)
        return (prefix_sums[window:] - prefix_sums[:window]).max(
            axis=0
        ) >= self._least_grams[sections]


def _ceil_half(q: int) -> int:
    return (q + 1) // 2


def _hash_short_grams(characters: np.ndarray, q: int) -> np.ndarray:
    """Hash the half-length gram at each position to one byte. Collisions can only cause false positives."""
    return ngram_hashes(characters, _ceil_half(q)).astype(np.uint8)
