"""Approximate search for many passages in a text, using a q-gram filter followed by banded alignment.

By the q-gram lemma, a passage of ``m`` characters shares at least ``m + 1 - q * (k + 1)`` q-grams
with any text within ``k`` edits of it. These lie on at most ``k + 1`` adjacent diagonals, so they fall
within a single band when bands are twice that wide and overlap by half. Only bands that reach this
threshold are aligned, with no false negatives (Rasmussen, Stoye and Myers, 2006).

When any window of a passage may match, the threshold is that of a single window. Each candidate band is first
aligned with the substring common to all windows and then, if that is within the edit budget, with every window.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Self

import numpy as np

from portalworks.llm.arrays import (
    chunk_offsets,
    ngram_hashes,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
)

_MOST_HITS = 1 << 20
_MAX_ALIGNMENTS = 1 << 13
_MAX_SLOT_BITS = 24
# Offset that keeps band indices positive for diagonals that start before the text.
_FIRST_BAND = 1 << 20


class QGramIndex:
    """Inverted index from q-gram hash to the passages and offsets where the q-gram occurs."""

    def __init__(
        self, hashes: np.ndarray, passages: np.ndarray, offsets: np.ndarray, q: int
    ) -> None:
        order = np.argsort(hashes)
        slot_bits = min(len(hashes).bit_length() + 3, _MAX_SLOT_BITS)
        self.q = q
        self._shift = 64 - slot_bits
        self._hashes = hashes[order]
        self._passages = passages[order].astype(np.int32)
        self._offsets = offsets[order].astype(np.int32)
        slot_sizes = np.bincount(
            (self._hashes >> self._shift).view(np.int64), minlength=1 << slot_bits
        )
        self._filled = slot_sizes > 0
        self._slots = sizes_to_offsets(slot_sizes).astype(np.int32)

    @classmethod
    def of_all_grams(
        cls,
        characters: np.ndarray,
        lengths: np.ndarray,
        passage_ids: np.ndarray,
        q: int,
    ) -> Self:
        gram_counts = lengths[passage_ids] - q + 1
        passages = passage_ids[offsets_to_row_indices(sizes_to_offsets(gram_counts))]
        offsets = ranges(0, gram_counts)
        return cls(
            ngram_hashes(characters.ravel(), q)[
                passages * characters.shape[1] + offsets
            ],
            passages,
            offsets,
            q,
        )

    def hits(
        self, text: np.ndarray, overlap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the passage, diagonal and text position of each shared q-gram, in bounded, overlapping chunks."""
        hashes = ngram_hashes(text, self.q)
        slots = (hashes >> self._shift).view(np.int64)
        positions = np.flatnonzero(self._filled[slots])
        slot_starts = self._slots[slots[positions]]
        sizes = self._slots[slots[positions] + 1] - slot_starts
        for start, end in pairwise(chunk_offsets(sizes, _MOST_HITS)):
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + overlap)
            )
            entries = ranges(slot_starts[chunk], sizes[chunk])
            hit_positions = np.repeat(positions[chunk], sizes[chunk])
            is_match = self._hashes[entries] == hashes[hit_positions]
            entries = entries[is_match]
            hit_positions = hit_positions[is_match]
            yield self._passages[entries].astype(
                np.int64
            ), hit_positions - self._offsets[entries], hit_positions


class PassageIndex:
    """Index for finding passages (arrays of non-zero code points) with up to ``error_rate`` edits per character.

    A passage longer than ``window`` matches if any ``window`` consecutive characters of it match. A passage
    shorter than ``exact_below`` must match exactly.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        error_rate: float,
        q: int,
        window: int | None = None,
        exact_below: int = 0,
    ) -> None:
        self.lengths = np.array([len(passage) for passage in passages])
        self._characters = np.zeros((len(passages), self.lengths.max()), np.uint32)
        self._characters[np.arange(self.lengths.max()) < self.lengths[:, None]] = (
            np.concatenate(passages)
        )
        self._windows = np.minimum(self.lengths, window or self.lengths)
        self.is_exact = self.lengths < exact_below
        self._budgets = np.where(
            self.is_exact, 0, self._windows * error_rate + 1e-9
        ).astype(np.int64)
        # Use a smaller q where the lemma would otherwise guarantee no shared q-grams.
        q_values = np.minimum(q, self._windows // (self._budgets + 1))
        self._least_hits = self._windows + 1 - q_values * (self._budgets + 1)
        self._tables = [
            QGramIndex.of_all_grams(
                self._characters, self.lengths, np.flatnonzero(q_values == n), n
            )
            for n in set(q_values.tolist())
        ]
        self._band = 2 * (int(self._budgets.max()) + 1)
        self.reach = int(self.lengths.max()) + self._band

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return the best match in each matching band, as an array with rows (passage, edits, start, end)."""
        passages, diagonals = self.candidates(text)
        slack = (self.lengths - self._windows)[passages]
        is_viable = np.ones(len(passages), bool)
        common_lengths = self._windows[passages] - slack
        to_check = np.flatnonzero((slack > 0) & (common_lengths > 0))
        edits = self._align_all(
            text,
            passages[to_check],
            diagonals[to_check],
            slack[to_check],
            common_lengths[to_check],
        )[1]
        is_viable[to_check] = edits <= self._budgets[passages[to_check]]
        passages = passages[is_viable]
        diagonals = diagonals[is_viable]
        window_counts = slack[is_viable] + 1
        matches = [np.empty((4, 0), int)]
        for start, end in pairwise(chunk_offsets(window_counts, _MAX_ALIGNMENTS)):
            offsets = sizes_to_offsets(window_counts[start:end])
            window_starts = ranges(0, window_counts[start:end])
            bands = start + offsets_to_row_indices(offsets)
            alignments = self._align_all(
                text,
                passages[bands],
                diagonals[bands],
                window_starts,
                self._windows[passages[bands]],
            )
            best = alignments[:, np.lexsort((alignments[1], bands))[offsets[:-1]]]
            matches.append(best[:, best[1] <= self._budgets[best[0]]])
        return np.hstack(matches)

    def candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and lowest diagonal of each band that reaches the q-gram lemma threshold."""
        candidate_bands = [np.empty(0, np.int64)]
        for table in self._tables:
            for passages, diagonals, _ in table.hits(text, self.reach):
                upper_bands = passages << 32 | (
                    diagonals // (self._budgets[passages] + 1) + _FIRST_BAND
                )
                bands, hit_counts = np.unique(
                    np.concatenate([upper_bands, upper_bands - 1]), return_counts=True
                )
                candidate_bands.append(
                    bands[hit_counts >= self._least_hits[bands >> 32]]
                )
        bands = np.unique(np.concatenate(candidate_bands))
        return bands >> 32, ((bands & 0xFFFFFFFF) - _FIRST_BAND) * (
            self._budgets[bands >> 32] + 1
        )

    def _align_all(self, text: np.ndarray, *bands: np.ndarray) -> np.ndarray:
        batches = (
            slice(start, start + _MAX_ALIGNMENTS)
            for start in range(0, len(bands[0]), _MAX_ALIGNMENTS)
        )
        return np.hstack(
            [
                np.empty((4, 0), int),
                *(
                    self._align(text, *(row[batch] for row in bands))
                    for batch in batches
                ),
            ]
        )

    def _align(
        self,
        text: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute semi-global edit distance (free start and end in the text) row by row, vectorized across bands.

        For each passage, ``lengths`` characters beginning at ``starts`` are aligned.
        Each DP cell stores ``edits * band_width + start_lane``, where ``start_lane`` is the lane its path began in.
        """
        edit_cost = self._band
        diagonals = diagonals + starts
        columns = np.minimum(
            starts + np.arange(lengths.max())[:, None], self._characters.shape[1] - 1
        )
        lanes = np.arange(self._band, dtype=np.int32)[:, None]
        positions = diagonals + np.arange(len(columns) + self._band)[:, None]
        text_chars = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            0,
        )
        cells = np.repeat(lanes, len(passages), axis=1)
        last_row = np.empty_like(cells)
        for row, passage_chars in enumerate(self._characters[passages, columns]):
            next_cells = cells + np.int32(edit_cost) * (
                text_chars[row : row + self._band] != passage_chars
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - edit_cost * lanes)
                + edit_cost * lanes
            )
            np.copyto(last_row, cells, where=lengths == row + 1)
        edits, start_lane = np.divmod(last_row.min(axis=0), edit_cost)
        return np.stack(
            [
                passages,
                edits,
                diagonals + start_lane,
                diagonals + last_row.argmin(axis=0) + lengths,
            ]
        )
