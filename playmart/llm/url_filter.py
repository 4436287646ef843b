"""Decide which URLs to keep: stated rules first, then a classifier.

A rule is a host and a path beginning, such as ``example.com/en/``; it holds for
the host and its subdomains, and the longest that fits decides.  Other URLs are
judged by logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.linear import FtrlSoftmax
from playmart.llm.text import char_grams, slices, sums

BITS = 16
SIZES = (3, 4, 5)


def host_of(url: str) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        found = F.when(fits & F.col("path").startswith(slash + path), F.lit(rule)).otherwise(found)
    return found


def _url_grams(host: pa.Array, path: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """n-gram buckets of hosts and of paths, which count apart."""
    for place, column in enumerate((host, path)):
        marked = pa.array([f"^{x}$" for x in column.to_pylist()], pa.string())
        for s in slices(marked):
            for size in SIZES:
                buckets, bounds = char_grams(s, size, BITS - 1)
                yield s.first, buckets + (place << (BITS - 1)), bounds


def train_url_model(labelled: DataFrame, per_label: int = 5_000, epochs: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias from a table of ``url`` and ``label`` (``allow`` or ``block``).

    At most ``per_label`` rows of each label are used, chosen by a hash of the url.
    """
    table = labelled.where("url is not null").select(host_of("url").alias("host"), path_of("url").alias("path"), "label")
    drawn = [table.where(F.col("label") == label).orderBy(F.xxhash64("host", "path"), "host", "path").limit(per_label) for label in ("allow", "block")]
    rows = drawn[0].union(drawn[1]).toArrow()
    own: list[list[np.ndarray]] = [[] for _ in range(len(rows))]
    for first, buckets, bounds in _url_grams(rows["host"], rows["path"]):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own[first + i].append(buckets[a:b])
    data = []
    for grams, label in zip(own, rows["label"].to_pylist(), strict=True):
        index = np.unique(np.concatenate(grams))
        data.append((index, np.ones(len(index)), np.array([label != "block", label == "block"], float)))
    fitted = FtrlSoftmax(1 << BITS, 2, rate=0.1, l1=0.05, l2=0.5).fit(data, epochs)
    weights = fitted.weights()
    return weights[:, 1] - weights[:, 0], float(fitted.bias[1] - fitted.bias[0])


#: Addresses in which every example name stands, so that only the name tells the labels apart.
FORMS = (
    "https://{}.com/", "https://www.{}.org/en/article/1024.html", "http://blog.{}.net/2024/05/", "http://m.{}.de/de/item?id=7",
    "https://{}.fr/fr/contact", "https://shop.{}.es/es/36", "https://www.{}.info/about", "https://{}.example/en/8",
)


def example_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the library: made-up host names, each with ``allow`` or ``block``, in every form of address."""
    lines = resources.files(__package__).joinpath("url_examples.csv").read_text().split()
    hosts = [line.split(",") for line in lines[1:]]
    return spark.createDataFrame([(form.format(host), label) for host, label in hosts for form in FORMS], "url string, label string")


def filter_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to each ``page_id`` and ``url``.

    ``rules`` maps each rule to ``allow`` or ``block``.  ``score`` is the
    classifier's probability of ``block``, which decides where no rule fits.  A
    url that is null or has no ``://`` has an empty host and path.
    """
    weights, bias = train_url_model(labelled)
    model = pages.sparkSession.sparkContext.broadcast(np.column_stack((weights, np.zeros(len(weights)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(len(batch), bias)
            for first, buckets, bounds in _url_grams(batch["host"], batch["path"]):
                total[first : first + len(bounds) - 1] += sums(model.value[buckets], bounds)[:, 0]
            yield batch.append_column("score", pa.array(1 / (1 + np.exp(-total))))

    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")).withColumn("rule", first_rule(rules))
    scored = parts.mapInArrow(run, "page_id long, host string, path string, rule string, score double")
    blocked = F.when(F.col("rule").isNull(), F.col("score") >= 0.5).otherwise(F.col("rule").isin([r for r, v in rules.items() if v == "block"]))
    verdict = F.when(blocked, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
