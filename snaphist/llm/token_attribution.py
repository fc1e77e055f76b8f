"""How many tokens each section of a text costs.

A text is encoded once, as a whole, so the counts add up to what a model reads. Each
token covers a span of the text; sections cover spans too; joining the two interval
lists attributes the tokens. A token that crosses a border goes to the section that
holds most of its bytes, and to the earlier one when two hold equally many.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snaphist.llm.byte_bpe import PATTERN, vocabulary
from snaphist.llm.tables import per_batch


class Encoder:
    """Token lengths in bytes; built once in each Python worker."""

    _built: dict[str, Encoder] = {}

    def __init__(self, ranks: bytes):
        import tiktoken

        pieces = vocabulary(ranks)
        self.encode = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={p: k for k, p in enumerate(pieces)}, special_tokens={}).encode_ordinary
        self.lengths = np.array([len(p) for p in pieces])

    @classmethod
    def of(cls, ranks: bytes) -> Encoder:
        key = hashlib.sha256(ranks).hexdigest()
        if key not in cls._built:
            cls._built[key] = cls(ranks)
        return cls._built[key]


def attribute(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Section of each token. Section k covers bytes ``borders[k]`` to ``borders[k + 1]``."""
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, ends - 1, "right") - 1
    best, most = first.copy(), np.minimum(ends, borders[first + 1]) - starts
    for k in range(1, int((last - first).max(initial=0)) + 1):
        at = np.minimum(first + k, last)
        share = np.minimum(ends, borders[at + 1]) - np.maximum(starts, borders[at])
        better = share > most
        best[better], most[better] = at[better], share[better]
    return best


def paragraphs(text: bytes) -> np.ndarray:
    """Borders of a text's paragraphs; a line break belongs to the one that it ends."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    return np.unique(np.concatenate([[0], breaks, [len(text)]]))


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """One row per row of ``docs`` and paragraph.

    Columns: doc_id, section (from 0), first_byte, n_bytes, n_tokens (attributed by the
    rule above) and n_crossing (those of them that reach into another section). A null or
    empty text has one empty section without tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> dict:
        encoder = Encoder.of(ranks)
        parts = []
        for k, text in enumerate(batch.column(1)):
            text = text.as_py() or ""
            borders = paragraphs(text.encode()) if text else np.zeros(2, np.int64)
            n = len(borders) - 1
            lengths = encoder.lengths[encoder.encode(text)] if text else np.zeros(0, np.int64)
            ends = np.cumsum(lengths)
            owner = attribute(ends - lengths, ends, borders) if text else np.zeros(0, np.int64)
            crossing = (ends > borders[owner + 1]) | (ends - lengths < borders[owner])
            parts.append((np.full(n, k), np.arange(n), borders[:-1], np.diff(borders), np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)))
        rows, *rest = map(np.concatenate, zip(*parts, strict=True)) if parts else [np.zeros(0, int)] * 6
        return {"doc_id": batch.column(0).take(pa.array(rows, pa.int64())), **dict(zip(("section", "first_byte", "n_bytes", "n_tokens", "n_crossing"), rest, strict=True))}

    return per_batch(docs.select("doc_id", "text"), f"doc_id {kind}, section int, first_byte long, n_bytes long, n_tokens long, n_crossing long", run)
