"""Cut tokenised documents into pieces of power-of-two lengths, one piece a sequence.

The binary digits of a document's length name its pieces: as many of the full
length as fit, then one for each set bit of the rest, longest first.  A batch is
drawn from pieces of one length, so no sequence holds two documents and none
needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tokens import load_encoder

#: Documents encoded at a time, and the bytes of ids after which a batch is sent on.
_READ_ROWS = 500
_SEND_BYTES = 8 << 20


def binary_lengths(total: int, longest: int) -> list[int]:
    """The lengths of a document's pieces; ``longest`` is a power of two."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]


def _piece_batches(vocabulary: str, longest: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
    schema = pa.schema(fields[: 6 if with_ids else 5])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), _READ_ROWS):
                part, rows, held = batch.slice(at, _READ_ROWS), [], 0
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                    ids = encoder.encode(text.as_py() or "") + end
                    start, total = 0, len(ids) // 4
                    for length in binary_lengths(total, longest):
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start, length, zlib.crc32(own), total, *([own] if with_ids else [])))
                        start += length
                    held += len(ids)
                    if held >= _SEND_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return run


def cut_to_buckets(docs: DataFrame, vocabulary: str, longest: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Every document as sequences whose lengths are powers of two up to ``longest``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  A
    document is its token ids and then ``end_id``, so a null or empty text gives
    one sequence of length 1.  Repeated rows are cut as often as they come, and an
    empty table gives no rows.  Returns per piece ``doc_id``, ``start`` (its place
    in the document), ``length``, ``ids_crc32``, ``doc_tokens``, with ``with_ids``
    the ids as little-endian 32-bit numbers, then ``sequence_id`` and ``offset``,
    which is always 0.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest piece must be a power of two, not {longest}")
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = chosen.mapInArrow(_piece_batches(vocabulary, longest, end_id, with_ids), columns)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(pieces: DataFrame, folder: str) -> None:
    """Write the sequences of each length to a folder of their own, ``length=1024`` and so on,
    from which batches of one length can be read.  Any length's rows are written by many tasks."""
    pieces.hint("rebalance", "length").write.partitionBy("length").parquet(folder)
