"""Text-preparation jobs over the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import contamination, fill_in_middle, fingerprints, language, licences, mixing, near_duplicates, packing, personal_data, quality, repeats, url_trust
from encore.llm.url_trust import Rule

URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one document that each group keeps."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each item they cover."""
    return contamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a third of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.filter(~held_out(3, 1)))
    return language.identify(docs, model, also={"held_out": held_out(3, 1)})


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document, with a digest of what the exact patterns give."""
    found = personal_data.personal_spans(_table(spark, data_dir, "documents"))
    return found.withColumn("exact_spans", F.sha2("exact_spans", 256)).withColumnRenamed("exact_spans", "base_sha256")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_sources(docs.select("doc_id", "source", mixing.word_count("text").alias("size")))


def run_url_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits it, and whether to use it."""
    return url_trust.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it compares after an edit and with the next document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = docs.withColumn("print", fingerprints.fingerprint(F.col("text")))
    near = fingerprints.with_next(printed, ["text", "print"])
    edited = near.select("doc_id", F.length("text").cast("long").alias("n_chars"), "print", "next_print", fingerprints.edited_text(F.col("text"), F.col("next_text")).alias("edited"))
    edited = edited.withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.containment(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.containment(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, by a network that never saw a quarter of them."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    unseen = held_out(4, 2)
    model = quality.fit(docs, labels.filter(~unseen))
    scored = quality.score_quality(docs, model, also={"held_out": unseen})
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def run_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph that puts a document under a known licence."""
    docs = _table(spark, data_dir, "documents")
    return licences.licence_statements(docs, licences.fit(docs))


def run_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut in three between lines, with digests of the new order and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"))


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in full training sequences; the tokenizer lies in the folder TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = packing.pack(_table(spark, data_dir, "documents"), ranks)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
