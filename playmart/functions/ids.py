"""Row ids: consecutive in a given order, or merely unique.

``line_id`` numbers rows that carry their file and line.  Rows are counted per
file and range of lines, a running sum of the counts gives each range its first id,
and rows are numbered inside their range.  Nothing is sampled, sorted as a whole or
written, and the rows to count need no more than their file and line.

``sequential_id`` numbers rows 1, 2, 3 ... in a sort order without putting all
rows through one task (a global ``row_number`` would):

1. Rows are range-partitioned on the order columns plus a tie-breaker, so even
   a run of rows with one order value (repeated lines, a hot file) is spread
   over several consecutive partitions, and sorted within each partition.
2. Each row gets its position inside its partition, and the result is
   checkpointed to the shared folder so the positions are fixed before reuse.
3. A per-partition row count (one row per partition) gives each partition's
   offset by a running sum; this table has at most ``partitions`` rows, so it
   is broadcast to add the offsets without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

_POS_MASK = (1 << 33) - 1


def sequential_id(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``.

    Rows that tie on ``order`` get consecutive ids in an unspecified order.
    The output is backed by a checkpoint, so its ids do not change when the
    result is used more than once.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = df.withColumn("_sq_tie", F.monotonically_increasing_id())
    ranged = tagged.repartitionByRange(n, *keys, F.col("_sq_tie")).sortWithinPartitions(
        *keys, F.col("_sq_tie")
    )
    return dense_id(ranged, id_col, start).drop("_sq_tie")


def dense_id(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in the order in which they lie.

    Rows are not moved; each partition is numbered by itself and then shifted by
    the count of rows before it.  The output is backed by a checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.select(
        "*",
        F.spark_partition_id().alias("_sq_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)).alias("_sq_pos"),
    ).checkpoint(eager=True)
    before = Window.orderBy("_sq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy("_sq_part")
        .agg(F.count(F.lit(1)).alias("_sq_n"))
        .select("_sq_part", F.coalesce(F.sum("_sq_n").over(before), F.lit(0)).alias("_sq_off"))
    )
    numbered = staged.join(F.broadcast(offsets), "_sq_part").withColumn(
        id_col, (F.lit(start) + F.col("_sq_off") + F.col("_sq_pos")).cast("long")
    )
    return numbered.drop("_sq_part", "_sq_pos", "_sq_off")


#: Lines of a file that are numbered together.
LINES_PER_RANGE = 1 << 16


def line_id(df: DataFrame, file: str, line: str, id_col: str, start: int = 1, range_lines: int = LINES_PER_RANGE) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` by ``file``, then ``line`` (a whole number).

    Neither may be null.  Rows that repeat a line get consecutive ids in an
    unspecified order.
    """
    ranged = df.withColumn("_range", F.floor(F.col(line) / range_lines))
    counts = ranged.groupBy(file, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(file).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    files = counts.groupBy(file).agg(F.sum("_n").alias("_n"))
    before = Window.orderBy(file).rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = files.select(F.col(file).alias("_file"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    firsts = (
        counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .join(files, F.col(file) == F.col("_file"))
        .select("_file", F.col("_range").alias("_of_range"), (F.col("_before") + F.col("_earlier")).alias("_first"))
    )
    place = F.row_number().over(Window.partitionBy(file, "_range").orderBy(line))
    numbered = ranged.withColumn("_place", place).join(firsts, (F.col(file) == F.col("_file")) & (F.col("_range") == F.col("_of_range")))
    numbered = numbered.withColumn(id_col, (F.lit(start - 1) + F.col("_first") + F.col("_place")).cast("long"))
    return numbered.drop("_range", "_place", "_file", "_of_range", "_first")


def unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col`` with ids that are unique but may have gaps.

    The values depend on partitioning, so write or checkpoint the result
    before using the ids in more than one place.
    """
    return df.withColumn(id_col, F.monotonically_increasing_id())
