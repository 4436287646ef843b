"""Tell the language of a text with softmax regression on character n-grams.

A text is the TF-IDF profile of its hashed runs of two and three characters,
scaled to a fixed sum.  Document frequencies come from all training texts; the
regression is fitted on a bounded sample per language, and a temperature on a
part held back from it turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.linear import FtrlSoftmax, softmax, temperature
from playmart.llm.sampling import sample_per_class
from playmart.llm.text import char_grams, slices, sums

BITS = 15
SIZES = (2, 3)
#: What the features of a text sum to.
SCALE = 50.0


@dataclass
class LanguageModel:
    languages: list[str]
    #: For each bucket, each language's weight times the bucket's idf, then the idf.
    table: np.ndarray
    bias: np.ndarray
    temperature: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        out = []
        for s in slices(texts):
            total = sum(sums(self.table[grams], bounds) for grams, bounds in (char_grams(s, n, BITS) for n in SIZES))
            out.append(self.bias + SCALE * total[:, :-1] / np.maximum(total[:, -1:], 1e-9))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))


def _frequency_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each bucket occurs."""
    found = np.zeros(1 << BITS, np.int64)
    for batch in batches:
        for s in slices(batch["text"]):
            grams = [char_grams(s, n, BITS) for n in SIZES]
            for at in range(0, len(s), 256):
                to = min(at + 256, len(s))
                present = np.zeros((to - at, 1 << BITS), bool)
                for buckets, bounds in grams:
                    present[np.repeat(np.arange(to - at), np.diff(bounds[at : to + 1])), buckets[bounds[at] : bounds[to]]] = True
                found += present.sum(axis=0)
    used = np.flatnonzero(found)
    yield pa.record_batch([pa.array(used, pa.int64()), pa.array(found[used])], ["bucket", "n"])


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets and their counts."""
    for batch in batches:
        rows = []
        for s in slices(batch["text"]):
            grams = [char_grams(s, n, BITS) for n in SIZES]
            for i in range(len(s)):
                own = np.concatenate([buckets[bounds[i] : bounds[i + 1]] for buckets, bounds in grams])
                used, n = np.unique(own, return_counts=True)
                rows.append((used.astype(np.int32).tobytes(), n.astype(np.int32).tobytes()))
        yield pa.record_batch([batch["doc_id"], batch["lang"], pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
                              ["doc_id", "lang", "buckets", "counts"])


def train_language_model(docs: DataFrame, per_language: int = 600, epochs: int = 4) -> LanguageModel | None:
    """Fit a model on rows with ``doc_id``, ``text`` and ``lang``; rows where text or lang is null are left out.

    The regression sees about ``per_language`` texts of each language.  Returns
    None when no row is left to learn from.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = known.select("text").mapInArrow(_frequency_batches, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    chosen = sample_per_class(known.select("doc_id", "lang"), "lang", per_language).select("doc_id")
    rows = known.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "text", "lang")
    sample = sorted(rows.mapInArrow(_profile_batches, "doc_id long, lang string, buckets binary, counts binary").collect())
    if not sample:
        return None
    most = max((r.n for r in counts), default=1)
    idf = np.full(1 << BITS, 1.0 + np.log(1.0 + most))
    for r in counts:
        idf[r.bucket] -= np.log(1.0 + r.n)
    languages = sorted({r.lang for r in sample})
    data = []
    for r in sample:
        index = np.frombuffer(r.buckets, np.int32)
        value = np.frombuffer(r.counts, np.int32) * idf[index]
        data.append((index, SCALE * value / max(value.sum(), 1e-9), np.eye(len(languages))[languages.index(r.lang)]))
    back = data[::5] if len(data) >= 50 else []
    fitted = FtrlSoftmax(1 << BITS, len(languages)).fit([x for i, x in enumerate(data) if not back or i % 5], epochs)
    weights = fitted.weights()
    logits = np.array([value @ weights[index] + fitted.bias for index, value, _ in back])
    heat = temperature(logits, np.array([int(np.argmax(t)) for _, _, t in back], int))
    return LanguageModel(languages, np.column_stack((weights * idf[:, None], idf)).astype(np.float32), fitted.bias, heat)


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add to each row ``doc_id``, ``lang_pred`` and ``score``, the model's probability for it.

    ``docs`` needs ``doc_id`` and ``text``.  A text that is null or has no letter
    is ``und`` with score 0, and so is every text when there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worded = np.array(batch["worded"].to_pylist(), bool)
            names, score = np.full(len(batch), "und", object), np.zeros(len(batch))
            if shared.value is not None and len(batch):
                p = softmax(shared.value.logits(batch["text"]) / shared.value.temperature)
                names = np.where(worded, np.array(shared.value.languages, object)[p.argmax(axis=1)], names)
                score = np.where(worded, p.max(axis=1), 0.0)
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    worded = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("worded")
    return docs.select("doc_id", "text", worded).mapInArrow(run, "doc_id long, lang_pred string, score double")
