"""Count the tokens of each field and line of a training record.

A record, its fields one under another, is encoded once as a whole, as it would
be for training; parts encoded alone would give other tokens at their edges.
The tokens' character spans are then joined with the spans of the lines.  A token
that crosses a boundary belongs to the line that holds most of its bytes, and on
a tie to the earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tokens import load_encoder


def attribute(ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens of each part, from the tokens' end bytes and the parts' bounds."""
    starts = np.concatenate(([0], ends[:-1]))
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends, "left") - 1
    for i in np.flatnonzero(first != last):
        own = np.arange(first[i], last[i] + 1)
        held = np.minimum(bounds[own + 1], ends[i]) - np.maximum(bounds[own], starts[i])
        first[i] = own[int(np.argmax(held))]
    return np.bincount(first, minlength=len(bounds) - 1)


def _line_batches(vocabulary: str, fields: tuple[str, ...]):
    def rows_of(doc_id: int, values: list[str | None], encoder) -> Iterator[tuple]:
        lines = [(f, i, line) for f, value in zip(fields, values, strict=True) if value is not None for i, line in enumerate(value.split("\n"))]
        if not lines:
            return
        record = "\n".join(line for _, _, line in lines)
        widths = [len(line.encode()) + 1 for _, _, line in lines]
        widths[-1] -= 1
        bounds = np.concatenate(([0], np.cumsum(widths)))
        ids = np.frombuffer(encoder.encode(record), "<u4")
        start = 0
        for (field, i, line), n in zip(lines, attribute(np.cumsum(encoder.widths[ids]), bounds).tolist(), strict=True):
            yield doc_id, field, i, start, len(line), n
            start += len(line) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        names = ["doc_id", "field", "line", "start", "n_chars", "n_tokens"]
        types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                columns = [part[f].to_pylist() for f in fields]
                rows = [r for doc_id, *values in zip(part["doc_id"].to_pylist(), *columns, strict=True) for r in rows_of(doc_id, values, encoder)]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return run


def line_tokens(docs: DataFrame, vocabulary: str, fields: tuple[str, ...] = ("source", "lang", "text")) -> DataFrame:
    """Tokens of each line of each field: ``doc_id``, ``field``, ``line`` from 0, ``start`` and ``n_chars``
    (place and length in the record, in characters) and ``n_tokens``.

    ``docs`` needs ``doc_id`` and the fields, all text.  Null fields are left out
    of the record; an empty one is an empty line.  Counts of a document add up to
    the tokens of its whole record, line breaks included.
    """
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *fields)
    return chosen.mapInArrow(_line_batches(vocabulary, fields), "doc_id long, field string, line int, start long, n_chars long, n_tokens long")
