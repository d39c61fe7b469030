"""Pipeline from raw documents to token ids for language-model training.

``run(spark, folder)`` applies all stages to the folder's ``documents`` table:
documents in no known language go, then exact copies, near copies and
documents that hold benchmark items; what is left is encoded. Each stage is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeloader.llm.bpe import decode_documents, encode_documents
from lakeloader.llm.decontamination import benchmark_passages
from lakeloader.llm.exact_duplicates import exact_duplicates
from lakeloader.llm.frames import written
from lakeloader.llm.language_id import language_known, learn_languages
from lakeloader.llm.near_duplicates import near_duplicates
from lakeloader.llm.queries import vocabulary_path
from lakeloader.session import load_table, prepare, work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents whose language can't be told: null and empty texts,
    texts without a letter, and those that fit no known language. The model
    learns from the documents that state theirs. If none does, no language is
    known, and all documents stay."""
    prepare(spark)
    model = learn_languages(docs.select("doc_id", "text", F.col("lang").alias("label")))
    return language_known(docs, model) if model.languages else docs


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the largest id. A null text counts
    as empty."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return exact_duplicates(whole).where("kept").select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Documents without words
    or without an id are in no group and stay."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold an item of the ``benchmark`` table. A
    document without an id stays."""
    found = benchmark_passages(docs, load_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text as they give it back; none and
    an empty text where there was none. The ids are written before they are
    decoded, as a task would need two Python workers at once otherwise, each
    with a vocabulary in memory."""
    prepare(spark)
    ids = written(encode_documents(docs, vocabulary_path()), "token-ids")
    return decode_documents(ids, vocabulary_path(), keep_ids=True)


STAGES = [
    ("known language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's rows for all documents of a folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
