"""Prepares a training corpus from the ``documents`` table in five steps.

Each stage takes the documents that the one before it kept, and the data folder for the tables it
compares them with. All but the last return the columns of ``documents``. An empty table gives an
empty one. Rows that repeat an id are kept or dropped together. Rows with a NULL id are never dropped as
poor, as copies or as leaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfare.llm import decontamination, jobs, lines, mixing, quality, simhash
from gridfare.scratch import saved
from gridfare.sources.tables import read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that surprise a model of trusted text."""
    judged = quality.judge_quality(docs, jobs.trusted_documents(spark, sf_dir))
    return docs.join(judged.where("NOT keep").select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that many documents repeat; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_first(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the source mix takes; ``copies``, which replaces a column of that name, says how often.

    Rows that share an id (NULL included) are taken alike, as often as the one that is taken most.
    Texts without words are not taken.
    """
    mix = mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS).where("taken > 0")
    copies = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("taken_copies"))
    docs = docs.drop("copies").where(mixing.word_count(F.col("text")) > 0)
    taken = docs.join(copies.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(copies["taken_id"]))
    return taken.withColumn("copies", F.col("taken_copies")).drop("taken_id", "taken_copies")


STAGES = [
    ("quality classifier", drop_poor_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder; each one's result is written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
