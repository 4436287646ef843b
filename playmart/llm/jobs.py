"""Jobs over the text tables of a folder, each ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.language import identify_language, train_language_model
from playmart.llm.length_buckets import cut_to_buckets
from playmart.llm.main_text import extract_main_text
from playmart.llm.mixture import mix_sources
from playmart.llm.packing import pack_documents
from playmart.llm.quality import assess_quality
from playmart.llm.sampling import held_out
from playmart.llm.similarity_join import similar_documents
from playmart.llm.token_counts import line_tokens
from playmart.llm.tokens import default_vocabulary
from playmart.llm.toxicity import toxicity, train_toxicity_model
from playmart.llm.url_filter import example_urls, filter_urls
from playmart.llm.vector_search import nearest_vectors
from playmart.session import share_package
from playmart.sources.tables import read_table

#: Hosts and sections whose pages are taken or refused whatever the classifier says.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Keep or refuse every page by its URL."""
    share_package(spark)
    return filter_urls(read_table(spark, root, "pages"), URL_RULES, example_urls(spark))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page."""
    share_package(spark)
    return extract_main_text(read_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    share_package(spark)
    return similar_documents(read_table(spark, root, "documents"))


def _training_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labels").where(~held_out())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    share_package(spark)
    judged = assess_quality(read_table(spark, root, "documents"), _training_labels(spark, root))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of them."""
    share_package(spark)
    docs = read_table(spark, root, "documents")
    told = identify_language(docs, train_language_model(docs.where(~held_out())))
    return told.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, its source and language lines included."""
    share_package(spark)
    return line_tokens(read_table(spark, root, "documents"), default_vocabulary())


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all vectors for each one whose id is divisible by 20."""
    share_package(spark)
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, by a model that saw no label of a fifth of them."""
    share_package(spark)
    docs = read_table(spark, root, "documents")
    model = train_toxicity_model(docs, _training_labels(spark, root))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    share_package(spark)
    return pack_documents(read_table(spark, root, "documents"), default_vocabulary())


def bucketed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as sequences of power-of-two lengths up to 1024 tokens."""
    share_package(spark)
    return cut_to_buckets(read_table(spark, root, "documents"), default_vocabulary())
