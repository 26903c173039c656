"""Cutting batches of texts into pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def segments(texts: list[str | None], size: int) -> Iterator[slice]:
    """Slices that cover the texts in order; each ends with the text that brings it to ``size`` characters."""
    start = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text or "")
        if held >= size or i == len(texts):
            yield slice(start, i)
            start, held = i, 0


def text_parts(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of a batch with their texts, cut like ``segments``; only one part's texts are Python strings at a time."""
    start = held = 0
    lengths = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
    for i, length in enumerate(lengths, 1):
        held += length
        if held >= size or i == len(lengths):
            part = batch.slice(start, i - start)
            yield part, part.column("text").to_pylist()
            start, held = i, 0
