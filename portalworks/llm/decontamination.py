"""Benchmark decontamination: find documents that contain an exact or fuzzy match of a benchmark passage."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalworks.frames import with_columns, summarise, union_all
from portalworks.llm.arrays import sizes_to_offsets, offsets_to_row_indices, ranges
from portalworks.llm.corpus import select_unique_texts, exclude_documents
from portalworks.llm.passage_search import PassageIndex
from portalworks.llm.passage_sieve import SAMPLE_SCHEMA, PassagePrefilter, sample_qgrams
from portalworks.llm.scratch import Scratch, stored
from portalworks.llm.tasks import map_cogroups, map_batches, split_batches

_MATCH_SCHEMA = (
    "doc_id LONG, item_id LONG, passage INT, edits INT, start LONG, end LONG"
)
_REGION_SCHEMA = "block INT, doc_id LONG, offset LONG, ends_text BOOLEAN, text STRING"
_SPANS_PER_SECTION = 20
_SEARCH_BATCH_SIZE = 1 << 19
_SPACE = ord(" ")
# Start of the Thai Unicode block. Scripts below this code point separate words with spaces.
_UNSPACED_SCRIPTS_START = 0x0E00


@dataclass(frozen=True)
class LeakCriteria:
    """Settings for leak detection. Matching ignores case and collapses spaces and punctuation to one space.

    A passage is any window of ``passage_chars`` consecutive characters in a benchmark item, so an excerpt
    of a long item is found at any offset. A shorter item is a single passage, with no minimum length.
    A match may have up to ``error_rate`` edits (insertions, deletions or substitutions) per character.
    Passages shorter than ``exact_chars`` must match exactly and on word boundaries.

    The last three settings limit memory use and do not affect results. By default, the index for one block
    and the prefilter for one scan each take about 200 MB, covering about 2 MB and 40 MB of benchmark text.
    """

    passage_chars: int = 100
    exact_chars: int = 30
    error_rate: float = 0.1
    q: int = 8
    passages_per_block: int = 40_000
    samples_per_scan: int = 6_000_000
    region_bytes_per_task: int = 16 << 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.error_rate < 0.5
            and max(2, self.exact_chars) <= self.passage_chars
            and self.q > 0
        ):
            raise ValueError(f"No search is possible with {self}.")

    @property
    def step(self) -> int:
        """The number of consecutive passages that share a passage id. The text covering them is called a span."""
        return self.passage_chars // 2

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return 0 if length < self.exact_chars else int(length * self.error_rate + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per document and matching ``passage`` of an item in ``benchmark`` (``item_id``, ``text``).

    Passages that start in the same interval of half a passage length share a passage id and an output row.
    ``edits`` is their minimum edit distance, and ``start`` and ``end`` locate that match as code point
    offsets in the original text.

    A benchmark within ``passages_per_block`` is indexed and broadcast, so no text is shuffled. For a larger
    one, only a prefilter is broadcast, and the short candidate regions that pass it are shuffled to the
    blocks they may match. In both cases the documents are scanned once per ``samples_per_scan`` samples.

    Texts with no letters or digits never match. Documents with a null id are dropped, documents and
    items are deduplicated, and an item without an id is reported with a null ``item_id``.
    """
    spark = docs.sparkSession
    texts = select_unique_texts(docs)
    with Scratch(spark) as scratch:
        sections = scratch.table(_split_into_sections(benchmark, criteria).distinct())
        n_blocks = math.ceil(
            (sections.agg(F.sum("stretches")).first()[0] or 0)
            / criteria.passages_per_block
        )
        if n_blocks == 0:
            matches = spark.createDataFrame([], _MATCH_SCHEMA)
        elif n_blocks == 1:
            matches = _search_texts(texts, sections.toArrow(), criteria)
        else:
            sections = with_columns(
                sections, block=f"pmod(hash(item_id, passage, characters), {n_blocks})"
            )
            matches = _search_regions(
                _find_candidate_regions(texts, sections, criteria, scratch),
                sections,
                criteria,
                scratch,
            )
    best_matches = summarise(
        matches, "doc_id", "item_id", "passage", best="min(struct(edits, start, end))"
    )
    return best_matches.select("doc_id", "item_id", "passage", "best.*")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matching items and best-matching item.

    Matches are ranked by fewest ``edits``, then longest ``match_length`` in code points, then smallest item id.
    """
    leaks = summarise(
        find_leaks(docs, benchmark, criteria),
        "doc_id",
        n_items="count(DISTINCT struct(item_id))",
        best="min(struct(edits, start - end, item_id, end - start AS match_length))",
    )
    report = select_unique_texts(docs).select("doc_id").join(leaks, "doc_id", "left")
    best_match_cols = (f"best.{name}" for name in ("item_id", "edits", "match_length"))
    return report.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        *best_match_cols,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop documents that contain a benchmark leak, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, criteria))


class _ConcatenatedTexts:
    """Normalized texts concatenated into one ``characters`` array, padded so that no alignment crosses two texts."""

    def __init__(self, texts: list[str], gap: int) -> None:
        self.lengths = np.array([len(text) for text in texts])
        self._gap, self._starts = gap, sizes_to_offsets(self.lengths + gap)[:-1]
        normalized = _normalize_text((" " * gap).join([*texts, ""]))
        normalized[ranges(self._starts + self.lengths, np.full(len(texts), gap))] = 0
        self._origins = _non_redundant_positions(normalized)
        self.characters = normalized[self._origins]

    def parts(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(offset, chunk)`` pairs of bounded size. Consecutive chunks overlap by the gap length."""
        for offset in range(0, len(self.characters), _SEARCH_BATCH_SIZE):
            yield offset, self.characters[
                offset : offset + _SEARCH_BATCH_SIZE + self._gap
            ]

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each position."""
        return np.searchsorted(self._starts, self._origins[positions], side="right") - 1

    def spans(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        """Convert start and end positions to code point offsets in the original texts."""
        bounds = (
            self._origins.take(starts, mode="clip"),
            self._origins.take(ends - 1, mode="clip") + 1,
        )
        return [
            np.clip(bound - self._starts[rows], 0, self.lengths[rows])
            for bound in bounds
        ]


class _BlockIndex:
    """Full passage index for one block of benchmark sections."""

    def __init__(self, sections: pa.Table, criteria: LeakCriteria) -> None:
        section_spans = [
            _split_with_overlap(characters, criteria.step, criteria)
            for characters in _decode_code_points(sections)
        ]
        span_counts = list(map(len, section_spans))
        self._item_ids = sections["item_id"].take(
            offsets_to_row_indices(sizes_to_offsets(span_counts))
        )
        self._numbers = ranges(sections["passage"].to_numpy(), span_counts)
        self._index = PassageIndex(
            list(chain(*section_spans)),
            criteria.error_rate,
            criteria.q,
            criteria.passage_chars,
            criteria.exact_chars,
        )

    def matches(self, batch: pa.RecordBatch) -> tuple[np.ndarray, dict]:
        """Search a batch of texts and return the matches' row indices and ``_MATCH_SCHEMA`` columns."""
        concatenated = _ConcatenatedTexts(batch["text"].to_pylist(), self._index.reach)
        hits = np.hstack(
            [
                self._index.search(chunk) + [[0], [0], [offset], [offset]]
                for offset, chunk in concatenated.parts()
            ]
        )
        splits_word = _is_within_word(
            concatenated.characters, hits[2]
        ) | _is_within_word(concatenated.characters, hits[3])
        span_idx, edits, start, end = hits[
            :, ~(self._index.is_exact[hits[0]] & splits_word)
        ]
        rows = concatenated.rows((start + end - 1) // 2)
        # Skip a leading space: it represents a whole run of punctuation, which is not part of the match.
        start, end = concatenated.spans(
            rows,
            start + (concatenated.characters.take(start, mode="clip") == _SPACE),
            end,
        )
        return rows, {
            "doc_id": batch["doc_id"].take(rows),
            "item_id": self._item_ids.take(span_idx),
            "passage": self._numbers[span_idx],
            "edits": edits,
            "start": start,
            "end": end,
        }


def _split_into_sections(benchmark: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Split each item into sections, each with its span count (``stretches``) and first ``passage`` id."""
    section_step = _SPANS_PER_SECTION * criteria.step

    def split_items(batch: pa.RecordBatch):
        columns = {"item_id": [], "passage": [], "stretches": [], "characters": []}
        for item in batch.to_pylist():
            normalized = _normalize_text(f" {item['text']} ")
            characters = normalized[_non_redundant_positions(normalized)][1:-1]
            for section_idx, section in enumerate(
                _split_with_overlap(characters, section_step, criteria)
            ):
                columns["item_id"].append(item["item_id"])
                columns["passage"].append(section_idx * _SPANS_PER_SECTION)
                columns["stretches"].append(
                    len(_split_with_overlap(section, criteria.step, criteria))
                )
                columns["characters"].append(section.tobytes())
        return columns

    items = benchmark.selectExpr("CAST(item_id AS LONG) AS item_id", "text").filter(
        "text IS NOT NULL"
    )
    return map_batches(
        items,
        split_items,
        "item_id LONG, passage INT, stretches INT, characters BINARY",
    )


def _split_with_overlap(
    characters: np.ndarray, step: int, criteria: LeakCriteria
) -> list[np.ndarray]:
    """Split into overlapping chunks, ``step`` apart, so that each passage is fully contained in exactly one."""
    last_start = max(0, len(characters) - criteria.passage_chars)
    starts = range(0, last_start + 1, step) if len(characters) else []
    return [
        characters[start : start + step - 1 + criteria.passage_chars]
        for start in starts
    ]


def _decode_code_points(sections: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.frombuffer(characters, np.uint32)
        for characters in sections["characters"].to_pylist()
    ]


def _search_texts(
    texts: DataFrame, sections: pa.Table, criteria: LeakCriteria
) -> DataFrame:
    index_broadcast = texts.sparkSession.sparkContext.broadcast(
        _BlockIndex(sections, criteria)
    )
    matches = stored(
        map_batches(
            texts, lambda batch: index_broadcast.value.matches(batch)[1], _MATCH_SCHEMA
        )
    )
    index_broadcast.destroy()
    return matches


def _find_candidate_regions(
    texts: DataFrame, sections: DataFrame, criteria: LeakCriteria, scratch: Scratch
) -> DataFrame:
    """Return the text regions that may contain a passage from each block, as ``_REGION_SCHEMA`` rows."""

    def sample_sections(batch: pa.RecordBatch):
        samples = []
        for characters in _decode_code_points(batch):
            window = min(len(characters), criteria.passage_chars)
            samples.append(
                sample_qgrams(characters, window, criteria.budget(window), criteria.q)
            )
        return {"block": batch["block"]} | {
            name: [row[name] for row in samples] for name in samples[0]
        }

    samples = scratch.table(
        map_batches(sections, sample_sections, f"block INT, {SAMPLE_SCHEMA}")
    )
    n_scans = math.ceil(
        samples.agg(F.sum(F.octet_length("samples") / 8)).first()[0]
        / criteria.samples_per_scan
    )
    shards = (
        samples.filter(F.pmod(F.hash("*"), F.lit(n_scans)) == scan_idx).toArrow()
        for scan_idx in range(n_scans)
    )
    return union_all(
        [_regions(texts, shard, criteria, scratch) for shard in shards if shard]
    )


def _regions(
    texts: DataFrame, samples: pa.Table, criteria: LeakCriteria, scratch: Scratch
) -> DataFrame:
    """Return each fixed-size cell of text that contains a candidate, extended by one cell on either side.

    A cell is longer than any alignment band.
    """
    max_edits = criteria.budget(criteria.passage_chars)
    cell_chars = criteria.passage_chars + criteria.step + 2 * (max_edits + 1)
    sc = texts.sparkSession.sparkContext
    prefilter_broadcast = sc.broadcast(
        (
            PassagePrefilter(samples, criteria.passage_chars, max_edits),
            samples["block"].to_numpy(),
        )
    )

    def extract_regions(batch: pa.RecordBatch):
        prefilter, block_by_section = prefilter_broadcast.value
        raw_texts = batch["text"].to_pylist()
        concatenated = _ConcatenatedTexts(raw_texts, cell_chars)
        candidates = []
        for offset, chunk in concatenated.parts():
            sections, positions = prefilter.candidates(chunk) + [[0], [offset]]
            candidates.append(
                np.unique(
                    [
                        block_by_section[sections],
                        concatenated.rows(positions),
                        positions // cell_chars,
                    ],
                    axis=1,
                )
            )
        blocks, rows, cells = np.hstack(candidates)
        starts, ends = concatenated.spans(
            rows, (cells - 1) * cell_chars, (cells + 2) * cell_chars
        )
        return {
            "block": blocks,
            "doc_id": batch["doc_id"].take(rows),
            "offset": starts,
            "ends_text": ends == concatenated.lengths[rows],
            "text": [
                raw_texts[row][start:end] for row, start, end in zip(rows, starts, ends)
            ],
        }

    regions = scratch.table(map_batches(texts, extract_regions, _REGION_SCHEMA))
    prefilter_broadcast.destroy()
    return regions


def _search_regions(
    regions: DataFrame, sections: DataFrame, criteria: LeakCriteria, scratch: Scratch
) -> DataFrame:
    """Search each block's regions, salted across tasks by total size. Each task rebuilds the block's index."""

    def search_group(task_regions: pa.Table, task_sections: pa.Table):
        if not task_regions:
            return {}
        block = _BlockIndex(task_sections, criteria)
        matches = pa.concat_tables(
            _find_interior_matches(block, batch)
            for batch in split_batches(task_regions.to_batches())
        )
        return dict(zip(matches.column_names, matches.columns))

    salt_count_expr = (
        f"int(ceil(sum(octet_length(text)) / {criteria.region_bytes_per_task}))"
    )
    salt_counts = scratch.table(summarise(regions, "block", salts=salt_count_expr))
    regions = with_columns(
        regions.join(salt_counts, "block"), salt="pmod(hash(doc_id, offset), salts)"
    )
    sections = sections.join(salt_counts, "block").selectExpr(
        "*", "explode(sequence(0, salts - 1)) AS salt"
    )
    n_tasks = salt_counts.agg(F.sum("salts")).first()[0] or 1
    keyed_dfs = (
        with_columns(df, task=f"block * {n_tasks}L + salt").drop("salts")
        for df in (regions, sections)
    )
    return stored(
        map_cogroups(
            *(df.repartition(n_tasks, "task") for df in keyed_dfs),
            "task",
            search_group,
            _MATCH_SCHEMA,
        )
    )


def _find_interior_matches(block: _BlockIndex, regions: pa.RecordBatch) -> pa.Table:
    """Return the matches in ``regions``, with offsets relative to the full document.

    Matches that touch a region boundary inside the document are dropped, since the boundary may split a word.
    Any true match dropped this way is found in another region.
    """
    rows, matches = block.matches(regions)
    offsets, ends_text = (
        regions[name].to_numpy(zero_copy_only=False)[rows]
        for name in ("offset", "ends_text")
    )
    lengths = pc.utf8_length(regions["text"]).to_numpy()[rows]
    is_interior = ((matches["start"] > 0) | (offsets == 0)) & (
        (matches["end"] < lengths) | ends_text
    )
    return pa.table(
        matches | {bound: matches[bound] + offsets for bound in ("start", "end")}
    ).filter(is_interior)


def _is_within_word(characters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position falls between two word characters of a space-delimited script."""
    adjacent_chars = characters.take([positions - 1, positions], mode="wrap")
    return ((adjacent_chars > _SPACE) & (adjacent_chars < _UNSPACED_SCRIPTS_START)).all(
        axis=0
    )


def _normalize_text(text: str) -> np.ndarray:
    """Return lowercased code points, with non-alphanumeric characters replaced by spaces."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    table = _build_normalization_table()
    return np.where(
        code_points < len(table), table.take(code_points, mode="clip"), code_points
    )


def _non_redundant_positions(normalized: np.ndarray) -> np.ndarray:
    """Return the positions that remain after collapsing each run of spaces to its first space."""
    is_non_space = normalized != _SPACE
    return np.flatnonzero(is_non_space | np.concatenate(([True], is_non_space[:-1])))


@cache
def _build_normalization_table() -> np.ndarray:
    """Build the lookup table for the Basic Multilingual Plane. Characters beyond it are rare and left unchanged."""
    return np.array(
        [
            ord(char.lower()[0]) if char.isalnum() else _SPACE
            for char in map(chr, range(1 << 16))
        ],
        np.uint32,
    )
