"""Score toxicity with a classifier trained by weak supervision.

Voters are small lexicons and patterns: a stated list of insults, and groups of
words and word beginnings that a bounded labelled sample ties to toxic texts.
How often each combination of votes occurs is counted over all documents.  From
these counts alone a generative model with a hidden label estimates how often
each voter fires on toxic and on clean texts, and how far voters repeat each
other.  Its posterior labels a bounded sample of texts, on which a linear
classifier over the same terms is trained; labelled rows set only its offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.linear import FtrlSoftmax
from playmart.llm.sampling import sample_per_class
from playmart.llm.similarity_join import similar_documents
from playmart.llm.text import Slice, slices, stem_hashes, word_hashes, words
from playmart.session import ensure_checkpoint_dir

#: Insults of everyday English.
INSULTS = (
    "idiot", "moron", "stupid", "loser", "pathetic", "worthless", "scum", "trash", "disgusting", "clown",
    "dumb", "imbecile", "filth", "vermin", "garbage", "creep", "coward", "fool", "jerk", "bastard",
)
STEMS = (4, 5, 6, 7, 8)
#: Voters made from mined terms, beside the stated list.
MINED_VOTERS = 7
#: Different toxic texts that a mined term must occur in at least.
LEAST_TEXTS = 3


def hash_terms(terms: tuple[str, ...]) -> np.ndarray:
    s = next(slices(pa.array([" ".join(terms)])))
    return word_hashes(s, words(s), lower=True)


def text_terms(s: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words and word beginnings of a slice, with the text each is in."""
    w = words(s)
    text = np.repeat(np.arange(len(s)), w.counts())
    letters = _without_marks(s, w)
    yield word_hashes(s, letters, lower=True), text
    for size in STEMS:
        found, own = stem_hashes(s, letters, size)
        yield found, text[own]


def _without_marks(s: Slice, w):
    """The words without one punctuation mark at their end."""
    last = s.data[w.ends - 1] if len(w.ends) else np.zeros(0, np.uint8)
    marked = np.isin(last, np.frombuffer(b".,!?;:)\"'", np.uint8)) & (w.ends - w.starts > 1)
    return type(w)(w.starts, w.ends - marked, w.bounds)


class Vocabulary:
    """Finds which of a few thousand terms occur in which texts."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)
        self.likely = np.zeros(1 << 16, bool)
        self.likely[(self.terms >> np.uint64(48)).astype(np.int64)] = True

    def present(self, s: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Each text and term found, once, in order of the texts."""
        pairs = [np.zeros(0, np.int64)]
        for found, text in text_terms(s):
            near = np.flatnonzero(self.likely[(found >> np.uint64(48)).astype(np.int64)])
            at = np.searchsorted(self.terms, found[near])
            hit = at < len(self.terms)
            near, at = near[hit], at[hit]
            hit = self.terms[at] == found[near]
            pairs.append(text[near[hit]] * len(self.terms) + at[hit])
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.terms), 1))


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        out = []
        for s in slices(texts):
            text, term = self.vocabulary.present(s)
            out.append(self.bias + np.bincount(text, self.weights[term], len(s)))
        return 1 / (1 + np.exp(-np.concatenate(out))) if out else np.zeros(0)


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of the partition each term occurs."""
    terms, toxic = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for batch in batches:
        label = np.array(batch["toxic"].to_pylist(), np.int64) == 1
        for s in slices(batch["text"]):
            hashes, text = (np.concatenate(x) for x in zip(*text_terms(s), strict=True))
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))[: len(hashes)]
            terms.append(hashes[new])
            toxic.append(label[s.first + text[new]])
    all_terms, all_toxic = np.concatenate(terms), np.concatenate(toxic)
    used, at = np.unique(all_terms, return_inverse=True)
    n, bad = np.bincount(at, minlength=len(used)), np.bincount(at, all_toxic, len(used)).astype(np.int64)
    yield pa.record_batch([pa.array(used.astype(np.int64)), pa.array(bad), pa.array(n - bad)], ["term", "bad", "good"])


def fit_label_model(votes: np.ndarray, counts: np.ndarray, prior: float = 0.1, rounds: int = 200) -> np.ndarray:
    """The probability that texts with each row of votes are toxic.

    ``votes`` holds distinct rows of 0 and 1, ``counts`` how many texts have each.
    Expectation-maximisation estimates each voter's rate of firing on either
    label.  A voter that doesn't fire abstains.  What two voters still share within
    a label is their correlation; a vote's evidence is divided by one plus its
    correlations with the other votes on the same text.
    """
    silent = ~votes.any(axis=1)
    posterior = np.where(silent, 0.01, 0.9)
    evidence = np.ones(votes.shape)
    for step in range(rounds):
        rates = []
        for label in (posterior, 1 - posterior):
            mass = counts * label
            rates.append(np.clip((mass @ votes + 0.5) / (mass.sum() + 1), 1e-4, 1 - 1e-4))
        bad, good = rates
        if step % 20 == 10:
            shared = np.zeros((votes.shape[1],) * 2)
            for label, rate in ((posterior, bad), (1 - posterior, good)):
                mass = counts * label
                off = (votes - rate) / np.sqrt(rate * (1 - rate))
                shared += (off * mass[:, None]).T @ off / counts.sum()
            np.fill_diagonal(shared, 0)
            evidence = 1 / (1 + votes @ np.clip(shared, 0, 1))
        prior = float(np.clip((counts * posterior).sum() / counts.sum(), 1e-3, 0.5))
        odds = np.log(prior / (1 - prior)) + (evidence * votes * np.log(bad / good)).sum(axis=1)
        posterior = np.where(silent, 0.1 * prior, 1 / (1 + np.exp(-odds)))
    return posterior


def _vote_batches(vocabulary: Vocabulary, voter: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = np.zeros(len(batch), np.int64)
            for s in slices(batch["text"]):
                text, term = vocabulary.present(s)
                np.bitwise_or.at(mask, s.first + text, 1 << voter[term])
            yield pa.record_batch([batch["doc_id"], pa.array(mask)], ["doc_id", "votes"])

    return run


def _present_batches(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            for s in slices(batch["text"]):
                text, term = vocabulary.present(s)
                cuts = np.searchsorted(text, np.arange(len(s) + 1))
                found += [term[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "terms"])

    return run


def least_texts(terms: int, toxic_share: float) -> int:
    """In how many texts, all of them toxic, a term must occur so that less than one of ``terms`` does by chance.

    It hangs on the sample's mix of labels and hardly on its size, so more texts help rare languages.
    """
    if not 0 < toxic_share < 1 or not terms:
        return LEAST_TEXTS
    return max(LEAST_TEXTS, int(np.log(terms) / -np.log(toxic_share)) + 1)


def _without_copies(sample: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of one text for each label in each group of near copies."""
    ensure_checkpoint_dir(sample.sparkSession)
    sample = sample.select("doc_id", "text", "toxic").checkpoint()
    groups = similar_documents(sample).select("doc_id", "component_id").distinct()
    first = sample.join(groups, "doc_id").groupBy("component_id", "toxic").agg(F.min(F.struct("doc_id", "text"))["text"].alias("text"))
    return first.select("text", "toxic")


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 2500, terms: int = 400, epochs: int = 5) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Terms are mined from at most about 4 * ``per_label`` texts of each label, where near
    copies count as one text, so that a term of a rare language needs no more texts than others.  The
    classifier learns from ``per_label`` texts with votes and as many without.  Votes are counted over all of
    ``docs``.  Without labelled rows the stated list alone votes.
    """
    texts = docs.select("doc_id", "text").where("text is not null")
    labelled = labels.select("doc_id", "toxic").where("toxic is not null").join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = F.broadcast(sample_per_class(labelled, "toxic", per_label))
    wide = sample_per_class(labelled, "toxic", 4 * per_label)
    different = _without_copies(texts.join(F.broadcast(wide), "doc_id")).checkpoint()
    counted = (
        different.mapInArrow(_term_batches, "term long, bad long, good long")
        .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(F.col("bad") + F.col("good") >= LEAST_TEXTS).checkpoint()
    )
    least = least_texts(counted.count(), different.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0)
    mined = (
        counted.where((F.col("bad") >= least) & (F.col("good") * 20 <= F.col("bad")))
        .orderBy(F.desc(F.col("bad") - 5 * F.col("good")), "term").limit(terms).collect()
    )
    stated = hash_terms(INSULTS)
    found = np.array([r.term for r in mined], np.int64).astype(np.uint64)
    vocabulary = Vocabulary(np.concatenate((stated, found)))
    voter = np.zeros(len(vocabulary.terms), np.int64)
    voter[np.searchsorted(vocabulary.terms, found)] = 1 + np.arange(len(found)) % MINED_VOTERS
    voter[np.searchsorted(vocabulary.terms, stated)] = 0

    votes = texts.mapInArrow(_vote_batches(vocabulary, voter), "doc_id long, votes long").checkpoint()
    seen = votes.groupBy("votes").count().collect()  # at most one row for each combination of eight votes
    if not seen:
        return ToxicityModel(vocabulary, np.full(len(vocabulary.terms), 3.0), -1.5)
    rows = (np.array([r.votes for r in seen])[:, None] >> np.arange(MINED_VOTERS + 1)) & 1
    posterior = dict(zip((r.votes for r in seen), fit_label_model(rows, np.array([float(r["count"]) for r in seen])).tolist(), strict=True))

    chosen = sample_per_class(votes.withColumn("any", F.col("votes") > 0), "any", per_label).select("doc_id", "votes", F.lit(None).cast("int").alias("toxic"))
    both = F.broadcast(chosen.union(sample.select("doc_id", F.lit(None).cast("long"), F.col("toxic").cast("int"))))
    present = texts.join(both.select("doc_id").distinct(), "doc_id").mapInArrow(_present_batches(vocabulary), "doc_id long, terms binary")
    data, known = [], []
    for r in sorted(present.join(both, "doc_id").collect(), key=lambda r: (r.doc_id, r.toxic is None)):
        index = np.frombuffer(r.terms, np.int32)
        if r.toxic is None:
            data.append((index, np.ones(len(index)), np.array([1 - posterior[r.votes], posterior[r.votes]])))
        else:
            known.append((index, r.toxic == 1))
    fitted = FtrlSoftmax(len(vocabulary.terms), 2, l1=0.01, l2=0.01).fit(data, epochs)
    weights = fitted.weights()[:, 1] - fitted.weights()[:, 0]
    return ToxicityModel(vocabulary, weights, _offset(weights, float(fitted.bias[1] - fitted.bias[0]), known))


def _offset(weights: np.ndarray, bias: float, known: list[tuple[np.ndarray, bool]]) -> float:
    """The offset that errs least on labelled texts; a clean text lost counts twice."""
    if not known:
        return bias
    total = np.array([weights[index].sum() for index, _ in known])
    toxic = np.array([t for _, t in known])
    ends = np.unique(total)
    cuts = np.concatenate(([ends[0] - 1], (ends[1:] + ends[:-1]) / 2, [ends[-1] + 1]))
    lost = [2 * (~toxic & (total > c)).sum() + (toxic & (total <= c)).sum() for c in cuts]
    return -float(cuts[int(np.argmin(lost))])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The model's score from 0 to 1 for a text column; a null or empty text has no terms and scores as clean."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score(text)
