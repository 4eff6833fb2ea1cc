"""From raw documents to a weighted training mix, in stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame that is
written and read again before the next one. All but the last return the
columns that they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import storage
from encore.llm import contamination, language, mixing, near_duplicates, personal_data


def _without(docs: DataFrame, removed: DataFrame, stage: str) -> DataFrame:
    """The documents whose doc_id is not in ``removed``; rows without an id stay.

    The ids are written first, so Spark knows their size when it picks the join.
    """
    out = storage.new_run_dir(docs.sparkSession, stage)
    ids = storage.write_table(removed.select("doc_id").distinct(), f"{out}/removed")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, and those that fit no learned language clearly."""
    found = language.identify(docs, language.fit(docs))
    return _without(docs, found.filter((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < 0.5)), "known_language")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, linked from 80 percent on.

    With 14 hashes in a collection, two documents at 80 percent miss each other about once in 11,000 times.
    """
    return _without(docs, near_duplicates.near_duplicates(docs, threshold=80, collection=14).filter(~F.col("kept")), "one_of_each")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold items of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, contamination.contaminated(docs, benchmark), "without_benchmarks")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind, and bring ``n_chars`` up to date."""
    return docs.withColumn("text", personal_data.masked("text")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix uses, with their ``size`` and the words ``taken`` of each, repeats counted.

    Columns of these two names are replaced.
    """
    docs = docs.drop("size", "taken")
    mix = mixing.mix_sources(docs.select("doc_id", "source", mixing.word_count("text").alias("size")))
    return docs.join(mix.filter("taken > 0").select("doc_id", "size", "taken"), "doc_id").select(*docs.columns, "size", "taken")


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_benchmarks", without_benchmarks),
    ("without_personal_data", without_personal_data),
    ("weighted_mix", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    out = storage.new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.write_table(stage(spark, docs, data_dir), f"{out}/{name}")
    return docs
