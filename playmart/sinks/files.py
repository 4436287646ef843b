"""File sinks: Parquet datasets (plain or partitioned), fully quoted CSV, keyed layouts.

Partitioned writes go through a ``rebalance`` hint on the partition columns:
rows of one partition value are written by as few tasks as their size needs,
and adaptive execution splits a partition that holds a large share of the
data (one busy month, say) across several tasks instead of one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows that one play or song repeats take less than half the space that they take with Spark's default codec, in the same time.
CODEC = "zstd"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    in_order: bool = False,
) -> None:
    """Write ``df`` as a Parquet dataset at ``path``.

    With ``partition_by`` the dataset is split into ``col=value`` folders.
    ``overwrite`` replaces the whole dataset (static overwrite), so nothing of
    an earlier or interrupted write survives.  Rows that lie ``in_order`` of
    ``partition_by`` within each task are written where they are, without a shuffle.
    """
    out = df.hint("rebalance", *partition_by) if partition_by and not in_order else df
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: Folders that one task writes when a dataset has a folder for nearly every row.
FOLDERS_PER_TASK = 500


def write_many_folders(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "errorifexists") -> None:
    """Write a partitioned Parquet dataset whose ``col=value`` folders are many and small.

    Opening files takes the time here, not their size, so tasks get a like number of
    folders instead of bytes, and each moves its own files into place when it ends
    (otherwise the driver would move them all, one by one).  A write that breaks off can
    leave some folders, without ``_SUCCESS``; ``overwrite`` replaces them, as in ``write_parquet``.

    On a local or mounted disk Spark's file system starts several processes for each
    folder, only to set access rights.  There the tasks write the same files through Arrow.
    """
    folders = df.agg(F.approx_count_distinct(F.xxhash64(*partition_by)).alias("n")).first()["n"]
    dealt = df.repartition(1 + folders // FOLDERS_PER_TASK, *partition_by)
    local = _local_folder(df.sparkSession, path)

    def writer(rows: DataFrame, mode: str) -> DataFrameWriter:
        out = rows.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*partition_by)
        return out.option("mapreduce.fileoutputcommitter.algorithm.version", "2")

    if local is None or mode == "ignore":
        writer(dealt, mode).parquet(path)
        return
    none = df.sparkSession.createDataFrame([], df.schema)
    # Checks or clears the place as ``mode`` says; the mark of a whole dataset comes last.
    writer(none, mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(path)
    _write_folders(dealt, local, partition_by)
    writer(none, "append").parquet(path)


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` on the local file system, or None if it lies in another store."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_folders(df: DataFrame, root: str, partition_by: Sequence[str]) -> None:
    """Each task writes its rows under ``root``, one file in each ``col=value`` folder.

    A file gets its name when it is whole, and a repeated task replaces its own files.
    """
    run = uuid.uuid4().hex
    names = [f"_name_of_{c}" for c in partition_by]

    def write(batches):
        import os

        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        task = TaskContext.get()
        file = f"part-{task.partitionId():05d}-{run}.snappy.parquet"
        part = f"_{task.taskAttemptId()}-{file}"
        special = {chr(c): f"%{c:02X}" for c in [*range(1, 32), 127, *b"\"#%'*/:=?\\{[]^"]}
        escaped = str.maketrans(special)
        now, folder, out, n = None, None, None, 0

        def finish():
            if out:
                out.close()
                os.replace(f"{folder}/{part}", f"{folder}/{file}")

        for batch in batches:
            keys = list(zip(*[batch.column(c).to_pylist() for c in names], strict=True))
            rows = batch.select([c for c in batch.schema.names if c not in names])
            starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            for start, stop in zip(starts, [*starts[1:], len(keys)], strict=True):
                if keys[start] != now:
                    finish()
                    now, n = keys[start], n + 1
                    values = [v.translate(escaped) if v is not None else "__HIVE_DEFAULT_PARTITION__" for v in now]
                    folder = "/".join([root, *[f"{c}={v}" for c, v in zip(partition_by, values, strict=True)]])
                    os.makedirs(folder, exist_ok=True)
                    out = pq.ParquetWriter(f"{folder}/{part}", rows.schema)
                out.write_batch(rows.slice(start, stop - start))
        finish()
        yield pa.RecordBatch.from_pydict({"n": [n]})

    stored = [c for c in df.columns if c not in partition_by]
    named = df.select(*stored, *[F.nullif(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(partition_by, names, strict=True)])
    named.sortWithinPartitions(*names).mapInArrow(write, "n long").agg(F.sum("n")).collect()


def write_batch_partition(df: DataFrame, path: str, partition_by: Sequence[str], in_order: bool = False) -> None:
    """Replace only the partitions that ``df`` holds rows for (dynamic overwrite).

    Used by incremental loads that tag each batch's rows with a batch column:
    writing a batch again replaces exactly its own folders, so a replay after a
    restart never doubles rows.  ``in_order`` is as in ``write_parquet``.
    """
    (
        (df if in_order else df.hint("rebalance", *partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", CODEC)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset back with its declared schema, partition columns included."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_many_folders(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> DataFrame:
    """``read_parquet`` for a dataset whose ``col=value`` folders are many.

    Values are taken from each file's path as it is read.  Spark would otherwise learn them all
    before it starts, in a time that grows with the square of the number of folders.
    """
    stored = T.StructType([f for f in schema.fields if f.name not in partition_by])
    files = spark.read.schema(stored).option("recursiveFileLookup", True).parquet(path)

    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    def value(name: str, back: int) -> Column:
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), back)
        text = decoded(F.substring(decoded(folder), len(name) + 2, 1 << 30))  # escaped as a folder, then as a URI
        return F.nullif(text, F.lit("__HIVE_DEFAULT_PARTITION__")).cast(schema[name].dataType).alias(name)

    values = {c: value(c, i - len(partition_by) - 1) for i, c in enumerate(partition_by)}
    return files.select(*[values.get(c, F.col(c)) for c in schema.fieldNames()])


def write_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write text columns as CSV with a header, every field quoted, quotes doubled.

    Leading and trailing spaces are kept as they are.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv_quoted`` back as text; empty fields stay '' and
    line breaks inside quotes stay in their field."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schema.fieldNames()])


def write_keyed(
    df: DataFrame,
    path: str,
    partition_key: Sequence[str],
    clustering: Sequence[Column],
    mode: str = "errorifexists",
) -> None:
    """Store rows grouped by ``partition_key`` and ordered by ``clustering``.

    A global sort on (partition key, clustering columns) range-partitions the
    table: each file covers a contiguous key range in clustering order, so a
    key lookup reads few files (Parquet min/max statistics prune the rest), and
    one very large key is spread over consecutive files instead of one task.
    """
    order = [F.col(k).asc() for k in partition_key] + list(clustering)
    df.orderBy(*order).write.mode(mode).parquet(path)
