"""Pack tokenised documents into training sequences of a fixed length.

Documents are encoded where they lie, and only lengths travel.  Pieces are dealt
into groups of bounded size by a hash, and each group is packed as it streams by, by best
fit: a piece goes to the open sequence it fills most.  A bitset holds which free
spaces exist among the open sequences, so that one is found in a few operations.
When all are taken the fullest closes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.tokens import load_encoder

#: Pieces that are packed together, bytes of text whose ids one group may carry, and sequences open at a time.
GROUP_PIECES = 100_000
GROUP_BYTES = 64 << 20
OPEN_SEQUENCES = 512


class BestFit:
    """Places pieces one after another and remembers only the open sequences."""

    def __init__(self, capacity: int, most_open: int = OPEN_SEQUENCES):
        self.capacity, self.most_open = capacity, most_open
        self._free_spaces, self._open_by_space, self._n_open, self._n = 0, defaultdict(list), 0, 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset of the next piece."""
        open_by_space = self._open_by_space
        fitting = self._free_spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
        else:
            if self._n_open == self.most_open:
                fullest = (self._free_spaces & -self._free_spaces).bit_length() - 1
                open_by_space[fullest].pop()
                self._n_open -= 1
                if not open_by_space[fullest]:
                    self._free_spaces ^= 1 << fullest
            space = self.capacity
            open_by_space[space].append(self._n)
            self._free_spaces |= 1 << space
            self._n_open += 1
            self._n += 1
        sequence = open_by_space[space].pop()
        if not open_by_space[space]:
            self._free_spaces ^= 1 << space
        if space > length:
            open_by_space[space - length].append(sequence)
            self._free_spaces |= 1 << (space - length)
        else:
            self._n_open -= 1
        return sequence, self.capacity - space


def best_fit(lengths: list[int], capacity: int, most_open: int = OPEN_SEQUENCES) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece, placed in the order given."""
    fit = BestFit(capacity, most_open)
    placed = [fit.place(length) for length in lengths]
    return [sequence for sequence, _ in placed], [offset for _, offset in placed]


def _piece_batches(vocabulary: str, capacity: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = []
                part = batch.slice(at, 1000)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                    ids = encoder.encode(text.as_py() or "") + end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        own = ids[4 * a : 4 * b]
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(own), *([own] if with_ids else [])))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if with_ids else 5]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)], names)

    return run


def _pack_groups(capacity: int, most_open: int):
    """Pack pieces that come ordered by ``part``; only a batch of them is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, fit = None, None
        for batch in batches:
            sequences, offsets = [], []
            for part, length in zip(batch["part"].to_pylist(), batch["length"].to_pylist(), strict=True):
                if part != now:
                    now, fit = part, BestFit(capacity, most_open)
                sequence, offset = fit.place(length)
                sequences.append((part << 32) + sequence)
                offsets.append(offset)
            out = batch.drop_columns(["part"])
            yield out.append_column("sequence_id", pa.array(sequences, pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))

    return run


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, most_open: int = OPEN_SEQUENCES, with_ids: bool = False
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` (long) and ``text``; a null text counts as empty and
    gives the closing ``end_id`` alone.  A longer document is cut into pieces of
    ``capacity`` tokens, of which the first may be shorter.  Returns per piece
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, with ``with_ids``
    the ids as little-endian 32-bit numbers, then ``sequence_id`` and ``offset``.
    Repeated rows are packed as often as they come; an empty table gives no rows.
    """
    n, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    # A token has a byte at least, so this many pieces at most.
    groups = 1 + max((n + size // capacity) // GROUP_PIECES, size // GROUP_BYTES if with_ids else 0)
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _piece_batches(vocabulary, capacity, end_id, with_ids), columns
    )
    draw = F.xxhash64("doc_id", "piece")
    dealt = pieces.withColumn("draw", draw).withColumn("part", F.pmod(draw, F.lit(groups))).repartition("part")
    ordered = dealt.sortWithinPartitions("part", "draw", "doc_id", "piece").drop("draw")
    return ordered.mapInArrow(_pack_groups(capacity, most_open), columns + ", sequence_id long, offset long")
