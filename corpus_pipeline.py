"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, written as Parquet in
the session's shared folder, and all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.mixture import mixed_documents
from playmart.llm.packing import pack_documents
from playmart.llm.quality import assess_quality
from playmart.llm.sampling import held_out
from playmart.llm.similarity_join import similar_documents
from playmart.llm.tokens import default_vocabulary
from playmart.llm.toxicity import toxicity, train_toxicity_model
from playmart.session import new_work_dir, share_package
from playmart.sources.tables import read_table


def _without(docs: DataFrame, refused: DataFrame) -> DataFrame:
    """The documents whose id isn't among those refused."""
    return docs.join(refused.select(F.col("doc_id").alias("refused_id")), docs["doc_id"] == F.col("refused_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model trained on the folder's labels finds toxic.

    Null and empty texts stay, repeated rows are judged alike, and other columns pass through.
    """
    share_package(spark)
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(toxicity(docs["text"], model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules or the forest reject, null and empty texts among them."""
    share_package(spark)
    judged = assess_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return _without(docs, judged.where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of each id.

    Texts that are null or empty are copies of nothing.
    """
    share_package(spark)
    kept = _without(docs, similar_documents(docs).where("component_id <> doc_id"))
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated.withColumnRenamed("doc_id", "repeated_id"), F.col("doc_id") == F.col("repeated_id"), "left_semi")
    return _without(kept, repeated).unionByName(again.dropDuplicates(["doc_id"]))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until their sources have the intended shares."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its token ids and its place in training sequences."""
    share_package(spark)
    return pack_documents(docs, default_vocabulary(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
