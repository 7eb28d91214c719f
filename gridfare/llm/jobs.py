"""The operators applied to the tables of a data folder: each job takes (spark, data_dir)."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfare.llm import (collocations, decontamination, exact_dedup, lines, mixing, neighbours, passages, pseudonyms, quality, secret_scan,
                          simhash, url_filter)
from gridfare.sources.tables import read_table

#: Weights of sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)
#: One vector in so many is searched for.
QUERY_STEP = 20
#: Setting that holds the secret key for pseudonyms, and the key for trial runs without it.
KEY_SETTING = "spark.gridfare.pseudonymKey"
TRIAL_KEY = "trial key, not secret"


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents that reviewers found good and harmless."""
    return read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.benchmark_overlaps(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its perplexity under trusted text, and whether to keep it."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of every document so that sources meet their target weights."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many lines it has and loses as repeated ones, and a digest of the rest."""
    kept = lines.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def fuzzy_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share with an earlier one."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, counts of the base kinds of secrets, a digest of their places, and all places found."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["order"] < len(secret_scan.BASE_RULES))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")
              for rule in secret_scan.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listing(base), 256).alias("base_sha256"),
                        secret_scan.listing(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is a multiple of ``QUERY_STEP``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that fits it, and whether to allow or block it."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms."""
    key = spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        warnings.warn(f"{KEY_SETTING} is not set: anyone can reverse pseudonyms made with the trial key", stacklevel=2)
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), key.encode())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal one that stays, and how many there are of them."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
