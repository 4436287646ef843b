"""Filter documents by quality with an isolation forest on rule statistics.

Plain rules first reject texts that are very short or mostly repeated.  The other
texts are judged by how easily random splits of their statistics set them apart:
shares of symbols, capitals, exclamation marks, repeated words and lines, and
word length.  Texts unlike the good ones are separated after few splits.  Labelled
rows calibrate from which score on a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.sampling import sample_per_class
from playmart.llm.text import Slice, Words, mix, slices, window_hashes, word_hashes, words
from playmart.session import ensure_checkpoint_dir

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")

_SYMBOL, _CAPITAL, _MARK = np.zeros((3, 256), bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[65:91] = True
_MARK[list(b"!?")] = True


def _repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its text has it more than once, and whether it is the first there."""
    _, first, at, n = np.unique(mix(keys + mix(text.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return n[at] > 1, is_first


def text_counts(s: Slice) -> np.ndarray:
    """The columns ``COUNTS`` for each text of a slice."""
    w = words(s)
    n_words, text = w.counts(), np.repeat(np.arange(len(s)), w.counts())
    inside = np.zeros(len(s.data) + 1, np.int8)
    inside[w.starts] += 1
    inside[w.ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    # Words that touch across two texts end and begin at the same byte.
    characters = s.per_text(inside & ((s.data & 0xC0) != 0x80))

    repeated = np.zeros(len(text), bool)
    if len(text) >= 3:
        windows = window_hashes(word_hashes(s, w), 3)
        own = np.flatnonzero(text[2:] == text[:-2])
        again = own[_repeats(windows[own], text[own])[0]]
        for k in range(3):
            repeated[again + k] = True

    breaks = np.flatnonzero(s.data == 10)
    starts = np.unique(np.concatenate((s.bounds[:-1], breaks + 1)))
    starts = starts[starts < len(s.data)]
    ends = np.append(starts[1:], len(s.data))
    ends = ends - (s.data[ends - 1] == 10)
    worded = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    lines = Words(starts[worded], ends[worded], w.bounds)
    line_text = np.searchsorted(s.bounds, lines.starts, "right") - 1
    again = ~_repeats(word_hashes(s, lines), line_text)[1]

    return np.column_stack((
        n_words, characters, s.per_text(_SYMBOL[s.data]), np.bincount(line_text[again], minlength=len(s)), np.bincount(text[repeated], minlength=len(s)),
        np.bincount(line_text, minlength=len(s)), s.per_text(_CAPITAL[s.data]), s.per_text(_MARK[s.data]),
    ))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(text_counts(s) for s in slices(batch["text"]))])
        yield pa.record_batch([batch["doc_id"], *(pa.array(c.astype(np.int64)) for c in rows.T)], ["doc_id", *COUNTS])


def rule_shares(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on, from rows of ``COUNTS``."""
    n, characters, symbols, dup_lines, repeated, lines, capitals, marks = counts.astype(float).T
    n, characters, lines = np.maximum(n, 1), np.maximum(characters, 1), np.maximum(lines, 1)
    return np.column_stack((symbols / n, capitals / characters, marks / n, repeated / n, dup_lines / lines, characters / n))


@dataclass
class IsolationForest:
    """Trees of random splits: for each node a column, a split value, two children, and the expected depth if it is a leaf."""

    column: np.ndarray
    value: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    size: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; higher is set apart after fewer splits."""
        total = np.zeros(len(rows))
        for column, value, child, depth in zip(self.column, self.value, self.child, self.depth, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(int(np.ceil(np.log2(self.size))) + 1):
                at = child[at, (rows[np.arange(len(rows)), column[at]] >= value[at]).astype(np.int64)]
            total += depth[at]
        return 2.0 ** (-total / len(self.column) / _mean_depth(self.size))


def _mean_depth(n: int) -> float:
    """Mean depth of an unsuccessful search in a random tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(rows: np.ndarray, trees: int = 200, size: int = 256, seed: int = 0) -> IsolationForest:
    rng = np.random.default_rng(seed)
    size = min(size, len(rows))
    deepest = int(np.ceil(np.log2(max(size, 2))))
    parts = []
    for _ in range(trees):
        nodes: list[list] = []

        def grow(own: np.ndarray, depth: int, nodes: list[list] = nodes) -> int:
            me = len(nodes)
            nodes.append([0, 0.0, me, me, depth + _mean_depth(len(own))])
            low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(1), np.zeros(1))
            uneven = np.flatnonzero(high > low)
            if depth < deepest and len(uneven):
                column = int(rng.choice(uneven))
                value = float(rng.uniform(low[column], high[column]))
                right = own[:, column] >= value
                nodes[me][:4] = column, value, grow(own[~right], depth + 1), grow(own[right], depth + 1)
            return me

        grow(rows[rng.choice(len(rows), size, replace=False)], 0)
        parts.append(nodes)
    widest = max(map(len, parts))
    table = np.zeros((trees, widest, 5))
    for t, nodes in enumerate(parts):
        table[t, : len(nodes)] = nodes
    return IsolationForest(table[:, :, 0].astype(np.int64), table[:, :, 1], table[:, :, 2:4].astype(np.int64), table[:, :, 4], size)


@dataclass
class QualityModel:
    """Usual range of each share among good texts, the forest, and the score from which a text is rejected."""

    low: np.ndarray
    high: np.ndarray
    forest: IsolationForest
    threshold: float

    def rejects(self, counts: np.ndarray) -> np.ndarray:
        return self.forest.scores(beyond(rule_shares(counts), self.low, self.high)) > self.threshold


def beyond(shares: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each share lies outside its usual range; 0 within."""
    return np.log1p(np.maximum(np.maximum(low - shares, shares - high), 0) / (high - low + 0.01))


def train_quality_model(good: np.ndarray, bad: np.ndarray, bad_share: float = 0.05) -> QualityModel | None:
    """Fit on the counts of labelled good and bad texts; None if there are too few good ones.

    The forest grows on the good texts and a few bad ones.  The threshold loses
    the fewest texts on the wrong side, where a good text counts ten times.
    """
    if len(good) < 20:
        return None
    shares = rule_shares(good)
    low, high = np.quantile(shares, [0.002, 0.998], axis=0)
    fine = beyond(shares, low, high)
    odd = beyond(rule_shares(bad), low, high)
    few = odd[np.linspace(0, len(odd) - 1, min(len(odd), max(1, int(bad_share * len(good))))).astype(int)] if len(odd) else odd
    forest = grow_forest(np.concatenate((fine, few)))
    of_good, of_bad = np.sort(forest.scores(fine)), np.sort(forest.scores(odd))
    cuts = np.unique(np.concatenate((of_good, of_bad)))
    lost = 10 * (1 - np.searchsorted(of_good, cuts, "right") / len(good)) + np.searchsorted(of_bad, cuts, "right") / max(len(bad), 1)
    least = cuts[lost <= lost.min() + 1e-12]
    return QualityModel(low, high, forest, float(least.mean() if len(least) == 1 else least[len(least) // 2]))


def assess_quality(docs: DataFrame, labels: DataFrame, least_words: int = 50, most_repeated: int = 50, per_label: int = 5000) -> DataFrame:
    """Judge each document: the counts ``COUNTS``, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad).  ``base_failed`` marks texts with fewer than
    ``least_words`` words, or with over ``most_repeated`` per cent of their words in
    repeated runs of three; null and empty texts fail.  The forest decides on the
    rest.  It learns from about ``per_label`` texts of each label; with fewer than
    20 good ones it keeps all that pass the rules.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counts = docs.select("doc_id", "text").mapInArrow(_count_batches, columns).withColumn("base_failed", failed).checkpoint()

    labelled = labels.select("doc_id", "quality").where("quality is not null").join(counts.where("not base_failed"), "doc_id")
    rows = sorted(sample_per_class(labelled, "quality", per_label).select("quality", "doc_id", *COUNTS).collect())
    table = np.array([tuple(r) for r in rows], np.int64).reshape(-1, 2 + len(COUNTS))
    model = docs.sparkSession.sparkContext.broadcast(train_quality_model(table[table[:, 0] == 1, 2:], table[table[:, 0] == 0, 2:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = ~np.array(batch["base_failed"].to_pylist(), bool)
            if model.value is not None and kept.any():
                kept &= ~model.value.rejects(np.column_stack([batch[c].to_numpy() for c in COUNTS]))
            yield batch.append_column("kept", pa.array(kept))

    return counts.mapInArrow(run, columns + ", base_failed boolean, kept boolean")
