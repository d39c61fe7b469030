"""Ready-made corpus jobs over a data folder.

Each reads whole tables of the folder and returns one row per document or per
finding. Long values such as texts, ids and spans are given as checksums, so
results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeloader.llm import (
    bpe, decontamination, exact_duplicates as exact, fingerprint_duplicates as fingerprints, language_id,
    near_duplicates as near, personal_data, quality, repeated_passages, resampling, secret_scan, token_records, vector_codes)
from lakeloader.llm.frames import hex_sha256, written
from lakeloader.session import load_table, work_dir


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(n: int) -> Column:
    """A document's fold, from 0 to n - 1, by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(0))


def _span_text(findings: Column) -> Column:
    """``kind:start:end`` of all findings, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _with_span_columns(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts per known kind, a checksum of their spans, and all spans."""
    known = F.filter("findings", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in kinds], hex_sha256(_span_text(known)).alias("base_sha256"),
        _span_text(F.col("findings")).alias("spans"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document."""
    found = secret_scan.find_secrets(load_table(spark, root, "documents"))
    return _with_span_columns(found, ["assign", "access", "hex"])


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of each document, and whether it is kept."""
    return near.near_duplicates(load_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, by a model of the labelled ones outside the
    held-out fold."""
    docs = load_table(spark, root, "documents")
    labels = load_table(spark, root, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = quality.learn_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality.score_quality(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document repeats from earlier ones in runs of 50."""
    found = repeated_passages.remove_repeated_passages(load_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", hex_sha256(F.col("kept_text")).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    encoded = bpe.encode_documents(load_table(spark, root, "documents"), vocabulary_path())
    decoded = bpe.decode_documents(encoded, vocabulary_path(), keep_ids=True)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        hex_sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        hex_sha256(F.col("text")).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    return decontamination.benchmark_passages(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of each document, and whether it is kept."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return exact.exact_duplicates(docs.withColumn("text_sha256", hex_sha256(text))).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents written to record files and read back."""
    folder = work_dir(spark, "token-records")
    token_records.write_token_records(load_table(spark, root, "documents"), vocabulary_path(), folder)
    return token_records.read_token_records(token_records.record_index(spark, folder), folder, with_ids=False)


def personal_data_found(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document."""
    found = personal_data.find_personal_data(load_table(spark, root, "documents"))
    return _with_span_columns(found, ["email", "ip", "card", "phone"])


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, by a model of those outside the held-out
    fold."""
    docs = load_table(spark, root, "documents")
    model = language_id.learn_languages(docs.where(fold(4) != 2).select("doc_id", "text", F.col("lang").alias("label")))
    return language_id.identify_languages(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def near_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document, and its group of documents with
    nearly the same one."""
    found = fingerprints.fingerprint_duplicates(load_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code of each embedding, and how far codes are from what they stand for,
    per vector and per label."""
    vectors = load_table(spark, root, "embeddings")
    books = vector_codes.learn_codebooks(vectors, vector_col="embedding")
    coded = written(vector_codes.encode_vectors(vectors, books, vector_col="embedding", label_col="label"), "vector-codes")
    per_label = written(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    two_digits = lambda code: F.lower(F.lpad(F.hex(code), 2, "0"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(F.transform("codes", two_digits), "").alias("code"), "error", "label_error",
        hex_sha256(F.lit(",".join(map(str, books.entries.ravel().tolist())))).alias("codebooks_sha256"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they look like benchmark
    items; the others have no rank."""
    return resampling.resample(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
