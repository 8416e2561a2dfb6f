"""Detection and masking of personally identifiable information (PII).

Regular expressions find candidate spans, checksums and range checks validate them, and nearby keywords
raise or lower their score. Each row is processed without a shuffle, in time linear in its length.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from portalworks.llm.corpus import select_texts
from portalworks.llm.pii_rules import NON_PII_KEYWORDS, RULES, PiiRule
from portalworks.llm.tasks import map_batches

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
# Small enough that a validated email, ip, card, phone or iban stays above the default threshold.
NON_PII_PENALTY = 0.2
_SPANS_SCHEMA = (
    "spans ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG, score: DOUBLE>>"
)
_WORD_REGEX = re.compile(r"[^\W\d_]+")


def detect_pii(
    docs: DataFrame, threshold: float = 0.5, rules: Sequence[PiiRule] = RULES
) -> DataFrame:
    """Return each row's ``doc_id``, the PII ``spans`` scoring at least ``threshold``, and the ``masked_text``.

    Span offsets are in code points and end-exclusive. Spans are ordered by rule, then by start. Spans of
    different kinds may overlap, in which case they are masked together. ``masked_text`` is null if there
    is nothing to mask. Null text is treated as empty. Rows are independent, so null and duplicate ids
    pass through. Every PII type contains a digit or an at sign, so texts with neither are skipped.
    """

    def scan_batch(batch: pa.RecordBatch):
        spans = [[]] * len(batch)
        masked_texts = [None] * len(batch)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], "[0-9@]")
        ).to_pylist():
            text = batch["text"][row].as_py()
            if detected := [
                span for span in score_spans(text, rules) if span["score"] >= threshold
            ]:
                spans[row], masked_texts[row] = detected, mask_spans(text, detected)
        return {"doc_id": batch["doc_id"], "spans": spans, "masked_text": masked_texts}

    return map_batches(
        select_texts(docs),
        scan_batch,
        f"doc_id LONG, {_SPANS_SCHEMA}, masked_text STRING",
    )


def score_spans(text: str, rules: Sequence[PiiRule] = RULES) -> Iterator[dict]:
    for rule in rules:
        for start, end in rule.propose(text):
            if rule.confirm(text[start:end]):
                context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                words = set(_WORD_REGEX.findall(context.lower()))
                score = rule.score + CONTEXT_BONUS * bool(words & rule.context)
                score -= NON_PII_PENALTY * bool(words & NON_PII_KEYWORDS)
                yield {
                    "kind": rule.kind,
                    "start": start,
                    "end": end,
                    "score": round(min(score, 1.0), 6),
                }


def mask_spans(text: str, spans: list[dict]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and use the first span's kind."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]
