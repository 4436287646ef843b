"""The prefix trie of conversations: which share their first turns, and what sharing saves.

A node stands for a distinct sequence of first turns.  Conversations are first
grouped by digests of blocks of several turns, each digest covering everything up
to the block's end.  Where all conversations that enter a block leave it alike, its
turns are nodes with the same members, and nothing more is compared.  Only in
blocks where they part are single turns grouped.

A node is named by its smallest member and its depth, so the nodes of one
conversation form a chain that hangs below the chain of another.  Sums over
subtrees add up each chain once and send its total to the nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

#: Turns of a block, and bytes of a digest.
BLOCK_TURNS = 4
DIGEST_BYTES = 16
#: Ids that agree but for this many last bits are written as one piece of text.
PIECE_BITS = 16
_ROOT = bytes(DIGEST_BYTES)


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn: ``conv_id`` and ``turns``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns stand in the
    order of their numbers, null first, then of role and text; repeated rows stay.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _path_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the digest of every prefix, the empty one first, and the words of each turn."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            digests, words = [], []
            for turns in part["turns"].to_pylist():
                digest, path, counts = _ROOT, [_ROOT], []
                for turn in turns or []:
                    role, text = ((turn[k] or "").encode() for k in ("role", "text"))
                    digest = hashlib.blake2b(b"%b%d %b%b" % (digest, len(role), role, text), digest_size=DIGEST_BYTES).digest()
                    path.append(digest)
                    counts.append(len(text.split()))
                digests.append(path)
                words.append(counts)
            yield pa.record_batch([part["conv_id"], pa.array(digests, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))], ["conv_id", "path", "words"])


def _ends_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's list of ids, whose pieces arrive in order."""
    node, n, state = None, 0, hashlib.sha256()

    def finished(node: bytes, n: int, state) -> pa.RecordBatch:
        return pa.record_batch([pa.array([node], pa.binary()), pa.array([n], pa.int64()), pa.array([state.hexdigest()])], ["node", "n_ends", "ends_sha256"])

    for batch in batches:
        done = []
        for key, count, ids in zip(*(batch[c].to_pylist() for c in ("node", "n_ids", "ids")), strict=True):
            if key != node:
                if node is not None:
                    done.append(finished(node, n, state))
                node, n, state = key, 0, hashlib.sha256()
            state.update(("," if n else "").encode() + ids.encode())
            n += count
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if node is not None:
        yield finished(node, n, state)


def _ends(paths: DataFrame) -> DataFrame:
    """The conversations that end at each node: ``n_ends`` and the hash of their sorted ids.

    Ids are sorted and joined in pieces of bounded size, so a node where very many
    conversations end sends few rows to the task that hashes them.
    """
    pieces = (
        paths.select(F.element_at("path", -1).alias("node"), "conv_id", F.shiftright("conv_id", PIECE_BITS).alias("piece"))
        .groupBy("node", "piece").agg(F.count("*").alias("n_ids"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "n_ids", "ids")
    return ordered.mapInArrow(_ends_batches, "node binary, n_ends long, ends_sha256 string")


def _nodes(paths: DataFrame, block: int) -> DataFrame:
    """Every node below the root with its members: ``node``, ``above``, ``depth``, ``conv_id``, ``n_convs`` and ``n_words``."""
    n_turns = F.size("words")
    entered = paths.where(n_turns > 0).select("conv_id", "path", n_turns.alias("n_turns"), F.explode(F.sequence(F.lit(0), n_turns - 1, F.lit(block))).alias("start"))
    ways = (
        entered.select("conv_id", "start", F.get("path", "start").alias("enter"), F.get("path", F.least("n_turns", F.col("start") + block)).alias("leave"))
        .groupBy("start", "enter", "leave").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
        .checkpoint()
    )
    parting = ways.groupBy("enter").agg(F.count("*").alias("n_ways")).where("n_ways > 1").select(F.col("enter").alias("forked"))
    marked = ways.join(parting, F.col("enter") == F.col("forked"), "left").select("conv_id", "start", "n_convs", F.col("forked").isNotNull().alias("parts"))

    depth = F.explode(F.sequence(F.col("start") + 1, F.least(F.size("words"), F.col("start") + block))).alias("depth")
    turns = marked.join(paths, "conv_id").select("conv_id", "n_convs", "parts", "path", "words", depth)
    at = F.col("depth")
    turns = turns.select(F.get("path", at).alias("node"), F.get("path", at - 1).alias("above"), "depth", "conv_id", "n_convs", F.get("words", at - 1).alias("n_words"), "parts")
    refined = turns.where("parts").groupBy("node", "above", "depth", "n_words").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return turns.where("not parts").drop("parts").unionByName(refined)


def conversation_trie(conversations: DataFrame, block: int = BLOCK_TURNS) -> DataFrame:
    """All nodes of the trie of the conversations' turns.

    ``conversations`` has a unique ``conv_id`` (long) and ``turns``, an array of
    structs with ``role`` and ``text``; other columns are ignored.  A null role or
    text counts as empty, and null or no turns put a conversation at the root.  An
    empty table gives no nodes.

    Returns per node ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``
    (null at the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in the subtree, itself included), ``saved_words`` (words of
    the subtree's turns that needn't be stored or computed again) and
    ``ends_sha256`` (of the ids of conversations that end there, ascending, joined
    by commas).
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    chosen = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    paths = chosen.mapInArrow(_path_batches, "conv_id long, path array<binary>, words array<long>").checkpoint()
    root = paths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(_ROOT).alias("node"), F.lit(None).cast("binary").alias("above"), F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("n_words"))

    ends = _ends(paths).withColumnRenamed("node", "end")
    own = _nodes(paths, block).unionByName(root).join(ends, F.col("node") == F.col("end"), "left").drop("end")
    no_ends = hashlib.sha256().hexdigest()
    is_leaf = F.when(F.col("n_convs") == F.col("n_ends"), 1).otherwise(0)
    own = own.withColumns({"leaf": is_leaf, "saved": (F.col("n_convs") - 1) * F.col("n_words"), "ends_sha256": F.coalesce("ends_sha256", F.lit(no_ends))})

    chain = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = own.withColumns({
        "leaves": F.sum("leaf").over(chain), "saved": F.sum("saved").over(chain),
        "next": F.when(F.row_number().over(chain) > 1, 1).otherwise(0), "top": F.lead("depth").over(chain).isNull(),
    }).checkpoint()

    hanging = below.where("top and depth > 0").select(F.col("conv_id").alias("of"), F.col("depth").alias("hangs"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    passed = hanging.join(paths, F.col("of") == F.col("conv_id")).select(F.posexplode(F.slice("path", 1, F.col("hangs"))).alias("at", "under"), "hangs", "more_leaves", "more_saved")
    more = passed.groupBy("under").agg(
        F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"), F.count_if(F.col("at") == F.col("hangs") - 1).alias("more_children")
    )
    full = below.join(more, F.col("node") == F.col("under"), "left").select(
        "node", "above", "top", "conv_id", "depth", "n_convs",
        (F.col("next") + F.coalesce("more_children", F.lit(0))).alias("n_children"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_words"), "ends_sha256",
    )

    # A node may have very many children; as a table of its own the other side lets Spark split them over tasks.
    parents = more.where("more_children > 0").select("under")
    owners = below.join(parents, F.col("node") == F.col("under"), "left_semi").select(F.col("node").alias("parent"), F.col("conv_id").alias("owner")).checkpoint()
    tops = full.where("top").join(owners, F.col("above") == F.col("parent"), "left").withColumn("parent_conv_id", F.col("owner"))
    rest = full.where("not top").withColumn("parent_conv_id", F.col("conv_id"))
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256"]
    return tops.select(*columns).union(rest.select(*columns))
