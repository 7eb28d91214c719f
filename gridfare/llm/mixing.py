"""Mixing sources to target weights with hash thresholds.

Every document has a fixed hash. A source that may give a part of its words gives the documents
whose hash lies below a threshold, so a smaller budget always takes a subset of a larger one, a
rerun takes the same documents, and nothing is sorted. The threshold is found from histograms:
words are summed per source and hash bucket, and only the bucket that the budget ends in is cut
into finer buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfare.scratch import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Buckets of a histogram, as bits of the hash, and how often the boundary bucket is refined.
BUCKET_BITS = 10
LEVELS = 4


def word_count(text: Column) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, source_size)``.

    Sources take ``weights`` in turn, in code point order with NULL last, and share the total
    size by weight. No source gets more than ``max_repeat`` times its size; what it cannot take
    is shared among the others by weight again, until none is above.
    """
    ordered = _numbered(sizes)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    table = saved(ordered.select("source", "source_size", weight.alias("weight"),
                                 (F.col("source_size") * max_repeat).alias("most")), 0)
    total = float(table.agg(F.sum("source_size")).first()[0] or 0)
    per_weight = 0.0
    while True:  # the share of one unit of weight only rises, and with it the set of full sources
        full = F.col("weight") * per_weight >= F.col("most")
        taken, left, count = table.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                       F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)).first()
        if not left or (new := (total - taken) / left) <= per_weight:
            break
        per_weight = new
    return table.select("source", "source_size",
                        F.least(F.col("weight") * per_weight, F.col("most")).alias("target"))


def _numbered(sizes: DataFrame) -> DataFrame:
    """Adds ``place``: the position of each source, counted in ranges so that no task sorts them all."""
    ranged = saved(sizes.repartitionByRange(F.col("source").asc_nulls_last())
                   .withColumn("part", F.spark_partition_id()), 0)
    before = (ranged.groupBy("part").count()
              .select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return ranged.withColumn("inside", inside).join(before, "part").select(
        "source", "source_size", (F.col("before") + F.col("inside") - 1).alias("place"))


def mix_sources(docs: DataFrame, weights: Sequence[float], max_repeat: float = 3.0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns ``(doc_id, size, source_size, target, taken)``, a row for each row of ``docs``. A
    source whose target is above its size repeats all its documents and then those below its
    threshold once more. ``taken`` is a whole multiple of ``size``, at most ``max_repeat`` times.
    Rows with the same id (NULL included) share a hash and are taken alike. Texts that are NULL,
    empty or blank have size 0 and take nothing. Other columns of ``docs`` are not read.
    """
    sized = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size"), F.xxhash64(F.col(doc_id)).alias("hash")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeat)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = saved(targets.withColumn("whole", whole.cast("long"))
                 .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), 0)
    cuts = _thresholds(sized, cuts)
    below = F.shiftrightunsigned("hash", 64 - BUCKET_BITS * LEVELS) < F.col("threshold")
    cuts = cuts.withColumnRenamed("source", "of")
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("whole") + below.cast("long"))).alias("taken")))


def _thresholds(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds each source's ``threshold`` on the leading bits of the hash: documents below it use up the budget."""
    cuts = cuts.withColumn("threshold", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        bucket = F.shiftrightunsigned("hash", 64 - BUCKET_BITS * level)
        edge = cuts.select(F.col("source").alias("of"), F.col("threshold").alias("edge"), "budget")
        histogram = (sized.join(edge, F.col("source").eqNullSafe(F.col("of"))
                                & (F.shiftright(bucket, BUCKET_BITS) == F.col("edge")))
                     .groupBy("of", "budget", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        running = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        # A finest bucket is taken when at least half of it fits; the others must fit whole.
        over = running - (F.col("words") / 2 if level == LEVELS else 0) > F.col("budget")
        used = (histogram.withColumn("over", over).groupBy("of")
                .agg(F.sum(F.when(F.col("over"), 0).otherwise(F.col("words"))).alias("used"),
                     F.min(F.when(F.col("over"), F.col("bucket"))).alias("next")))
        first = F.shiftleft("threshold", BUCKET_BITS)
        past = F.when(F.col("used").isNull(), first).otherwise(first + (1 << BUCKET_BITS))
        cuts = saved(cuts.join(used, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "whole", (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"),
            F.coalesce("next", past).alias("threshold")), 0)
    return cuts.drop("budget")
