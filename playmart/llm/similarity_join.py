"""Near-duplicate documents: links between texts whose word shingles overlap.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  Candidates come from PartEnum signatures.  Sizes are cut into bands
so that linked sets lie in one band or in neighbouring ones, and differ in at most
k shingles there.  The range of all shingle hashes is cut into somewhat more than
k / 2 groups, so in some group linked sets differ in one shingle at most.  Each group
has two or three parts, and a signature is what a group holds without one of them.
Linked sets therefore share a signature.  If a set happens to leave so many
parts empty that this isn't certain, it gets signatures of another cut as well.

Passages that many documents repeat make large groups of equal signatures.  If
two linked sets must share t signatures, each may leave out its t - 1 commonest
and still meet the other, which drops most of those groups.  Within a group, each member
is first compared with one hub, the member that shares most with others, and those
outside the hub's component with a second one.  This joins most near copies with few
comparisons.  Of the groups that still hold several components, small ones compare all
their members.  In large ones, members are compared if they share one of their rarest
shingles: of linked sets, each holds the other's but for a quarter, so the rarest
quarter and one more must meet, while texts that only repeat a passage don't.  The
result is that of comparing every text with every other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.graph import connected_components
from playmart.llm.small import broadcast_if_small
from playmart.llm.text import mix, shingle_sets, slices
from playmart.session import ensure_checkpoint_dir

#: Signatures that one task sorts, and those that a task gathers before it sends them on.
BUCKET_SIGNATURES = 1_500_000
SEND_SIGNATURES = 750_000
#: Sets that are compared go to every task whole up to this size in all; beyond it they are shuffled.
SENT_WHOLE_BYTES = 24 << 20
#: Rounds in which groups meet a hub before their open pairs are compared; more hardly join anything.
HUB_ROUNDS = 2
#: Members up to which an open group compares all its pairs.
SMALL_GROUP = 12
#: Up to this many differing shingles, groups have three parts and not two.
THREE_PARTS_UP_TO = 24
#: Cuts that a band's signatures are numbered for, and slots of the table that tells common shingles from rare ones.
CUTS = 1 << 8
SLOTS = 1 << 18
_SLOTS_SENT = 1 << 12


class Bands:
    """Size bands for a similarity of ``share`` / 100, and how the shingles of each are cut."""

    def __init__(self, share: int):
        self.share = share
        low = [1]
        while low[-1] < 1 << 40:
            low.append(low[-1] * 100 // share + 1)
        self.low = np.array(low)

    def of(self, size: int) -> Iterator[tuple[int, int, int, int]]:
        """Each band where a set of this size can meet a different one at least as large: its number,
        its groups and their parts, and the most shingles in which linked sets differ."""
        first = int(np.searchsorted(self.low, size, "right")) - 1
        for band in (first, first + 1):
            low, high = int(self.low[band]), int(self.low[band + 1]) - 1
            top = (100 - self.share) * 2 * high // (100 + self.share)
            if low * self.share <= 100 * size and top:
                most = (100 - self.share) * (size + min(high, size * 100 // self.share)) // (100 + self.share)
                yield band, top // 2 + top // 24 + 2 + int(high**0.5 / 4), 3 if top <= THREE_PARTS_UP_TO else 2, most


def _signatures(sets: list[np.ndarray], bands: Bands) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """All signatures of some sets, the row in ``owners`` of each, and the owners:
    index of the set, band with cut, and how many signatures it must share with a linked set."""
    owners, found, owner_of = [], [], []
    for i, shingles in enumerate(sets):
        for band, groups, parts, most in bands.of(len(shingles)) if len(shingles) else ():
            for cut in count():
                placed = mix(shingles + np.uint64(cut)) if cut else shingles
                part = ((placed >> np.uint64(32)) * np.uint64(groups * parts)) >> np.uint64(32)
                whole = np.zeros(groups * parts, np.uint64)
                np.add.at(whole, part.astype(np.int64), mix(placed))
                whole = whole.reshape(groups, parts)
                filled = np.count_nonzero(whole, axis=1)
                # One differing shingle spoils a group with one filled part, two spoil any other.
                weak, strong = int((filled == 1).sum()), int((filled > 1).sum())
                spare = strong + weak - most if most < weak else strong - (most - weak) // 2
                without = whole.sum(axis=1, dtype=np.uint64)[:, None] - whole
                place = np.flatnonzero(without)
                found.append(mix(without.ravel()[place] + mix(place.astype(np.uint64) + np.uint64((band * CUTS + cut % CUTS) << 40))))
                owner_of.append(np.full(len(place), len(owners), np.uint32))
                owners.append((i, band * CUTS + cut % CUTS, spare))
                if spare > 0:
                    break
    if not owners:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32), []
    return np.concatenate(found), np.concatenate(owner_of), owners


def set_id(shingles: np.ndarray) -> int:
    """A hash that equal sets share."""
    return int((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def _digest_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x for s in slices(batch["text"]) for x in ((len(y), set_id(y)) for y in shingle_sets(s, width))]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([n for n, _ in sets], pa.int64()), pa.array([k if n else None for n, k in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"],
            )

    return run


def _signature_batches(width: int, share: int, buckets: int):
    """Signatures packed by bucket: a few binary rows in place of one row for each.  Equal sets are sent once."""

    def pack(found: list, owner_of: list, owners: list[tuple[int, int, int]]) -> pa.RecordBatch:
        signature, owner = np.concatenate(found), np.concatenate(owner_of)
        bucket = ((signature >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[b] : cuts[b + 1]]
            used, local = np.unique(owner[own], return_inverse=True)
            table = np.array([owners[u] for u in used.tolist()], np.int64)
            rows.append((b, signature[own].astype(np.uint32).tobytes(), local.astype(np.uint32).tobytes(), table.tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
            ["bucket", "signatures", "owner", "owners"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(share)
        found, owner_of, owners, held = [], [], [], 0
        known: set[int] = set()
        for batch in batches:
            for s in slices(batch["text"]):
                sets = {i: x for x in shingle_sets(s, width) if (i := set_id(x)) not in known}
                known.update(sets)
                ids = list(sets)
                signature, owner, new = _signatures(list(sets.values()), bands)
                if not new:
                    continue
                found.append(signature)
                owner_of.append(owner + np.uint32(len(owners)))
                owners += [(ids[i], band, spare) for i, band, spare in new]
                held += len(signature)
                if held >= SEND_SIGNATURES:
                    yield pack(found, owner_of, owners)
                    found, owner_of, owners, held = [], [], [], 0
                    known.clear()
        if held:
            yield pack(found, owner_of, owners)

    return run


def _shared_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The signatures of a partition that different sets share, a row for each set."""
    keys, owner_of, tables, n = [], [], [], 0
    for batch in batches:
        for row in batch.to_pylist():
            table = np.frombuffer(row["owners"], np.int64).reshape(-1, 3)
            keys.append((np.uint64(row["bucket"]) << np.uint64(32)) + np.frombuffer(row["signatures"], np.uint32))
            owner_of.append(np.frombuffer(row["owner"], np.uint32) + np.uint32(n))
            tables.append(table)
            n += len(table)
    if not n:
        return
    key, owner, table = np.concatenate(keys), np.concatenate(owner_of), np.concatenate(tables)
    del keys, owner_of, tables
    order = np.argsort(key, kind="stable")
    key = key[order]
    same = key[1:] == key[:-1]
    shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
    key, owner = key[shared], owner[order[shared]]
    ids = table[owner, 0]
    order = np.lexsort((ids, key))
    key, owner, ids = key[order], owner[order], ids[order]
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])))[: len(key)]
    key, owner, ids = key[new], owner[new], ids[new]
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    keep = size[group] > 1
    for at in range(0, int(keep.sum()), 100_000):
        part = np.flatnonzero(keep)[at : at + 100_000]
        yield pa.record_batch(
            [
                pa.array(key[part].astype(np.int64)), pa.array(ids[part]), pa.array(table[owner[part], 1]),
                pa.array(table[owner[part], 2]), pa.array(size[group[part]].astype(np.int64)),
            ],
            ["signature", "set_id", "band", "spare", "size"],
        )


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash, enough to compare two sets."""
    short = shingles >> np.uint64(24)
    return short.astype(np.uint32).tobytes() + (short >> np.uint64(32)).astype(np.uint8).tobytes()


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    buffer = packed.as_buffer()
    n = buffer.size // 5
    return np.frombuffer(buffer, np.uint32, n) + (np.frombuffer(buffer, np.uint8, n, 4 * n).astype(np.uint64) << np.uint64(32))


def _set_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x for s in slices(batch["text"]) for x in shingle_sets(s, width)]
            yield pa.record_batch(
                [pa.array([set_id(x) for x in sets], pa.int64()), pa.array([_packed(x) for x in sets], pa.binary())],
                ["set_id", "shingles"],
            )

    return run


def _linked_batches(share: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                a, b = _unpacked(x), _unpacked(y)
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= share * (len(a) + len(b) - both))
            yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _open_groups(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Groups whose members still lie in several components, each member with its component.

    Components only grow together, so a group that is left out here never opens again.
    """
    named = groups.drop("label", "main", "members").join(labels, groups.set_id == labels.node, "left")
    named = named.withColumn("label", F.coalesce("component", "set_id")).drop("node", "component")
    top = named.groupBy("signature").agg(
        F.max(F.struct("weight", "set_id", "label"))["label"].alias("main"), F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("members")
    )
    return named.join(top.where("low <> high").select("signature", "main", "members"), "signature")


def _hub_pairs(groups: DataFrame, labelled: bool) -> DataFrame:
    """Pairs of a group's hub and each member that may still be outside its component."""
    if labelled:
        hubs = groups.where("label <> main").groupBy("signature").agg(F.max(F.struct("weight", "set_id", "label")).alias("h"))
        pairs = groups.join(hubs, "signature").where("label <> h.label").withColumn("hub", F.col("h.set_id"))
    else:
        hubs = groups.groupBy("signature").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("hub"))
        pairs = groups.join(hubs, "signature").where("set_id <> hub")
    return pairs.select(F.least("hub", "set_id").alias("a"), F.greatest("hub", "set_id").alias("b")).distinct()


def _pairs_within(groups: DataFrame, by: str) -> DataFrame:
    """All pairs of sets with the same value of ``by`` that lie in different components."""
    one = groups.select(by, F.col("set_id").alias("a"), F.col("label").alias("of_a"))
    other = groups.select(by, F.col("set_id").alias("b"), F.col("label").alias("of_b"))
    return one.join(other, by).where("a < b and of_a <> of_b").select("a", "b")


def _slot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a partition fall in each slot, a row for each run of slots."""
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for packed in batch["shingles"]:
            total += np.bincount((_unpacked(packed) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    runs = total.reshape(-1, _SLOTS_SENT)
    used = np.flatnonzero(runs.any(axis=1))
    yield pa.record_batch([pa.array(used, pa.int64()), pa.array([runs[i].tobytes() for i in used.tolist()], pa.binary())], ["run", "counts"])


def _sum_slots(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c, np.int64) for c in table["counts"].to_pylist())
    return pa.table({"run": table["run"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _rare_batches(common: np.ndarray, share: int):
    """The rarest shingles of each set, of which linked sets must share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = []
            for packed in batch["shingles"]:
                own = _unpacked(packed)
                order = np.lexsort((own, common[(own % np.uint64(SLOTS)).astype(np.int64)]))
                rare.append(own[order[: len(own) - -(-share * len(own) // 100) + 1]].astype(np.int64))
            row = np.repeat(np.arange(len(rare)), [len(x) for x in rare])
            yield pa.record_batch([batch["set_id"].take(pa.array(row)), batch["label"].take(pa.array(row)), pa.array(np.concatenate(rare))], ["set_id", "label", "shingle"])

    return run


def _rare_pairs(members: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """Pairs of ``members`` (``set_id``, ``label``) in different components that share a rare shingle.

    Rarity is read off a table of fixed size that counts shingles by a hash.
    """
    own = sets.join(members.withColumnRenamed("set_id", "member"), F.col("set_id") == F.col("member")).select("set_id", "label", "shingles").checkpoint()
    counted = own.select("shingles").mapInArrow(_slot_batches, "run long, counts binary").groupBy("run").applyInArrow(_sum_slots, "run long, counts binary")
    common = np.zeros((SLOTS // _SLOTS_SENT, _SLOTS_SENT), np.int64)
    for r in counted.collect():  # at most the whole table, 2 MB
        common[r.run] = np.frombuffer(r.counts, np.int64)
    rare = own.mapInArrow(_rare_batches(common.ravel(), share), "set_id long, label long, shingle long").checkpoint()
    met = rare.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("shingle")
    return _pairs_within(rare.join(met, "shingle"), "shingle")


def _open_pairs(groups: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """The pairs of open groups that may still link: all of a small group, those with a rare shingle in common of a large one."""
    small = _pairs_within(groups.where(F.col("members") <= SMALL_GROUP), "signature")
    large = groups.where(F.col("members") > SMALL_GROUP).select("set_id", "label").distinct().checkpoint()
    return (small if large.isEmpty() else small.union(_rare_pairs(large, sets, share))).distinct()


def _sets_of(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets that some pairs name, sent to every task whole if they are few."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    needed = sets.join(broadcast_if_small(named), "set_id", "left_semi")
    few = (needed.agg(F.sum(F.length("shingles"))).first()[0] or 0) <= SENT_WHOLE_BYTES
    return F.broadcast(needed) if few else needed


def similar_documents(docs: DataFrame, width: int = 5, share: int = 75) -> DataFrame:
    """Group documents whose texts are near copies of one another.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A text's set holds its distinct runs of ``width`` lower-cased words, or its
    whole word sequence when it is shorter.  Two documents link when the sets'
    common part is at least ``share`` per cent of their union.  Null or empty
    texts have no shingles and link with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id that links lead to.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = texts.mapInArrow(_digest_batches(width), "doc_id long, n_shingles long, set_id long").checkpoint()

    total = digests.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_SIGNATURES + 1)
    least = digests.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    copies = digests.where("set_id is not null").join(least, "doc_id", "left_anti").select("doc_id").distinct().checkpoint()
    shared = (
        texts.join(broadcast_if_small(copies), "doc_id", "left_anti").select("text")
        .mapInArrow(_signature_batches(width, share, buckets), "bucket int, signatures binary, owner binary, owners binary")
        .repartitionById(buckets, F.col("bucket"))
        .mapInArrow(_shared_batches, "signature long, set_id long, band long, spare long, size long")
    )
    own = Window.partitionBy("set_id", "band").orderBy(F.desc("size"), "signature")
    kept = shared.withColumn("place", F.row_number().over(own)).where("place >= spare").select("signature", "set_id", "size")
    weights = Window.partitionBy("set_id")
    groups = kept.withColumn("weight", F.sum("size").over(weights)).drop("size").checkpoint()

    members = groups.select("set_id").distinct()
    first = least.join(members, "set_id").select("doc_id").checkpoint()
    sources = texts.join(broadcast_if_small(first), "doc_id", "left_semi").select("text")
    sets = sources.mapInArrow(_set_batches(width), "set_id long, shingles binary").checkpoint()

    tested, links, labels = None, None, None
    no_labels = spark.createDataFrame([], "node long, component long")
    for by_hub in (True,) * HUB_ROUNDS + (False,):
        if labels is not None or not by_hub:
            groups = _open_groups(groups, labels if labels is not None else no_labels).checkpoint()
        pairs = _hub_pairs(groups, labels is not None) if by_hub else _open_pairs(groups, sets, share)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = pairs.checkpoint()
        compared = _sets_of(pairs, sets)
        new = (
            pairs.join(compared.withColumnsRenamed({"set_id": "b", "shingles": "y"}), "b")
            .join(compared.withColumnsRenamed({"set_id": "a", "shingles": "x"}), "a")
            .mapInArrow(_linked_batches(share), "a long, b long")
            .checkpoint()
        )
        tested = pairs if tested is None else tested.union(pairs)
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            labels = connected_components(links)

    named = digests.withColumn("component", F.col("set_id"))
    if labels is not None:
        named = digests.join(labels, digests.set_id == labels.node, "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = named.where("set_id is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return named.join(lowest, "component", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
