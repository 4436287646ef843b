"""Mix the sources of a corpus to target shares of its words.

Sizes are summed per source.  A source's target, divided by its size, is its
repetition rate.  Each document is then taken floor(rate) times, and once more
when a hash of its id falls below the rate's fraction, so a rerun takes the same
copies and no table has to be sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.small import broadcast_if_small
from playmart.session import ensure_checkpoint_dir

#: A table of sources is sent to all tasks up to this many rows.
MOST_SENT_WHOLE = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], volume: float, most: float) -> DataFrame:
    """The words each source should give: columns ``source``, ``source_size``, ``target``.

    ``sizes`` has a row per document with ``source`` and ``size``.  Sources in
    code-point order (null last) weigh ``weights``, repeated as needed, and share
    ``volume`` times all words.  No target exceeds ``most`` times its source's
    size; the excess is shared among the others by weight.  Handles one row per
    source, so the sorted windows stay small.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(every) - 1) % len(weights)))
        .withColumn("limit", most * F.col("source_size"))
    )
    # Sources reach their limits in the order limit / weight: all before the first
    # source whose fair share of what is left stays within its limit are held to it.
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    share = (volume * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("share", share)
        .withColumn("first", F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "share")))
        .withColumn("level", F.min("first").over(whole)["share"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def _with_copies(rows: DataFrame, targets: DataFrame, doc_id: str, source: str, seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows, by their source's rate and a hash of their id."""
    targets = broadcast_if_small(targets.withColumnRenamed("source", "of").checkpoint(), MOST_SENT_WHOLE)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(float(1 << 53))
    joined = rows.join(targets, F.col(source).eqNullSafe(F.col("of"))).drop("of")
    return joined.withColumn("copies", F.floor(rate) + (draw < rate - F.floor(rate)).cast("long"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), volume: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often to take each document so that sources meet their target words.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns a row per input
    row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    and ``copies``.  A null source is a source of its own; a null or empty text
    has size 0; rows with equal ids are taken alike; an empty table gives none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    return _with_copies(sizes, source_targets(sizes, weights, volume, most), "doc_id", "source", seed)


def mixed_documents(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), volume: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """The documents of the mix with all their columns, each repeated as often as ``mix_sources`` takes it."""
    ensure_checkpoint_dir(docs.sparkSession)
    targets = source_targets(docs.select("source", word_count("text").alias("size")), weights, volume, most)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    taken = _with_copies(whole, targets, "doc.doc_id", "doc.source", seed).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
