"""Removing lines that many documents repeat, against levelled sorted runs of line hashes.

Documents arrive in batches, those with the largest ids first. The keys that a batch adds are
written as one run, sorted by hash. A batch is first merge-anti-joined with the runs' settled keys,
those already found in enough documents: the first document seen with a key keeps it, so more
sightings change nothing and are not stored. When a level has collected ``FANOUT`` runs, they are
merged into one sorted run of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfare.scratch import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FANOUT = 3
#: Two 64-bit hashes: among 10^12 different lines one alone would repeat by chance.
KEY = ["hash", "check"]


def split_lines(text: Column) -> Column:
    """The lines of a text; NULL has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Sorted runs of ``(hash, check, holders, keeper)`` in levels; a key's rows add up over the runs."""

    def __init__(self, min_docs: int, batch_rows: int):
        self.batch_rows = batch_rows
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = []

    def counts(self) -> DataFrame:
        """One row for each key in any run: the documents that hold it and the largest of their ids."""
        return _merged([run for level in self.levels for run in level])

    def add(self, held: DataFrame) -> None:
        """Adds a batch ``(hash, check, doc_id)``, one row for each document and key.

        Ids must be smaller than in earlier batches.
        """
        if any(self.levels):
            settled = self.counts().where(F.col("holders") >= self.min_docs).select(*KEY)
            held = held.join(settled.hint("merge"), KEY, "left_anti")
        self._store(held.groupBy(*KEY).agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper")), 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(saved(run.sortWithinPartitions(*KEY), self.batch_rows * FANOUT ** level))
        if len(runs) == FANOUT:
            self.levels[level] = []
            self._store(_merged(runs), level + 1)


def _merged(runs: list[DataFrame]) -> DataFrame:
    return (reduce(DataFrame.unionByName, runs).groupBy(*KEY)
            .agg(F.sum("holders").alias("holders"), F.max("keeper").alias("keeper")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share, except in the largest id.

    Lines are compared without white space at both ends and with A-Z lowered; only those of at least
    ``min_chars`` characters are dropped. ``text`` holds the lines that stay, joined by line feeds;
    ``n_lines`` and ``n_dropped`` are added. A NULL text counts as one empty line and becomes empty.
    Rows that repeat an id count as one document together. NULL ids count as the smallest document.
    Columns of ``docs`` that bear the added names are replaced; ``__of``, ``__version`` and
    ``__dropped`` are reserved.
    """
    lines = F.transform(split_lines(F.col(text)), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    long_lines = F.filter(F.transform(lines, lambda line, at: F.struct(line.alias("line"), at.alias("at"))),
                          lambda x: F.char_length(x["line"]) >= min_chars)
    key = F.translate("long.line", CAPITALS, SMALL)
    identity = [F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version")]
    keyed = saved(docs.select(*identity, F.explode(long_lines).alias("long")).select(
        "doc_id", "version", "long.at", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check")))

    runs = LineRuns(min_docs, keyed.count() // batches)
    held = keyed.select("doc_id", *KEY).distinct()
    steps = [i / batches for i in range(batches - 1, 0, -1)]
    cuts = keyed.agg(F.percentile_approx("doc_id", F.lit(steps).cast("array<double>"), 1000)).first()[0] if steps else []
    upper = None
    for lower in [*sorted(set(cuts or []), reverse=True), None]:
        batch = held if lower is None else held.where(F.col("doc_id") > lower)
        runs.add(batch if upper is None else batch.where((F.col("doc_id") <= upper) | F.col("doc_id").isNull()))
        upper = lower
    repeated = runs.counts().where(F.col("holders") >= min_docs).select(*KEY, "keeper")
    dropped = (keyed.join(repeated, KEY).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("__of"), F.col("version").alias("__version"))
               .agg(F.sort_array(F.collect_set("at")).alias("__dropped")))
    joined = docs.join(dropped.hint("shuffle_hash"), F.col(doc_id).eqNullSafe(F.col("__of"))
                       & (F.xxhash64(text) == F.col("__version")), "left")
    all_lines = split_lines(F.col(text))
    kept = F.when(F.col("__dropped").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(
        F.array_join(_without(all_lines, F.col("__dropped")), "\n"))
    others = [F.col(c) for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    return joined.select(*others, kept.alias(text),
                         F.size(all_lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted positions ``dropped``: the stretches between them, in linear time."""
    ends = F.concat(dropped, F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))
