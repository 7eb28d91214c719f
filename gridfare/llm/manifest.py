"""A Merkle manifest of a dataset: digests that tell whether single rows are still as recorded.

Each row is a leaf. The rows of a group, such as a language, form a tree in which the digests of eight
neighbours become one node of the next level, and the groups' roots form one more such tree. Only
every third level is stored. A proof, the siblings on a row's way to the root, needs the levels in
between as well: each stored subtree of 512 nodes works them out anew from its lowest level, hands
every node its siblings and forgets them again, so that no task ever holds more than such a subtree.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfare.scratch import saved

#: Neighbours that share a parent, and how many levels lie between two stored ones.
FANOUT, STORED_EVERY = 8, 3
SUBTREE = FANOUT ** STORED_EVERY


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


class Manifest:
    """Stored levels of two kinds of trees: over the rows of each group, and over the groups' roots.

    A level holds ``(tree, at, digest, size, ...)``: the node's position in the level and how many nodes
    the level has. Lowest levels also say what their leaves stand for, in ``id``. With a ``folder``
    the levels stay there for ``open``, else they go when the application ends.
    """

    def __init__(self, rows: list[DataFrame], groups: list[DataFrame]):
        self.rows, self.groups = rows, groups

    @classmethod
    def build(cls, leaves: DataFrame, folder: str | None = None) -> Manifest:
        """``leaves`` holds ``(tree, id, digest, ...)``; rows of a tree are ordered by id, then digest. NULL counts as a tree."""
        name = F.coalesce(F.concat(F.lit(":"), F.col("tree")), F.lit(""))  # sorts as the tree does, NULL first
        rows = _grown(_numbered(leaves.withColumn("tree", name)), folder and f"{folder}/rows")
        groups = rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
        return cls(rows, _grown(_numbered(groups), folder and f"{folder}/groups"))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        """The manifest that ``build`` left in a folder."""

        def levels(part: str) -> list[DataFrame]:
            table = spark.read.parquet(f"{folder}/{part}")
            last = table.agg(F.max("level")).first()[0]
            return [table.where(F.col("level") == i).drop("level") for i in range(-1 if last is None else last + 1)]

        return cls(levels("rows"), levels("groups"))

    def proofs(self) -> DataFrame:
        """The leaves with ``subroot``, ``root`` and ``proof``: digests before and after each node on the way up."""
        root = F.lit("").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("root"), F.array().cast(_PROOF).alias("above")
        groups = _descended(self.groups, self.groups[-1].select(*root), ["root"])
        subroots = groups.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("at"), "root",
                                 F.col("digest").alias("subroot"), F.col("proof").alias("above"))
        return _descended(self.rows, subroots, ["subroot", "root"]).drop("tree", "at", "size")


_PROOF = "array<struct<before: string, after: string>>"


def _numbered(nodes: DataFrame) -> DataFrame:
    """Adds ``at``, the position in the node's tree, and ``size``, the tree's number of nodes."""
    spark = nodes.sparkSession
    # Written first, so that sampling the order does not compute the digests again. Equal rows may be dealt out by "row".
    order = ["tree", "id", "digest", "row"]
    read = saved(nodes.withColumn("row", F.monotonically_increasing_id()))
    placed = saved(read.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
                   .sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")  # an id tells the partition and the place in it
    parts = placed.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return (placed.withColumn("part", part).join(parts, ["tree", "part"])
            .withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def _subtrees(level: DataFrame) -> DataFrame:
    """``(tree, subtree, size, nodes, level0, ...)``: stored subtrees with their missing levels, the last one for their top node."""
    others = [c for c in level.columns if c not in ("tree", "at", "size")]
    trees = level.groupBy("tree", F.expr(f"at div {SUBTREE}").alias("subtree")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", *others))).alias("nodes"))
    trees = trees.withColumn("level0", F.transform("nodes", lambda node: node["digest"]))
    for i in range(STORED_EVERY):
        below = F.col(f"level{i}")
        runs = F.sequence(F.lit(1), F.size(below), F.lit(FANOUT))
        above = F.transform(runs, lambda at: F.sha2(F.array_join(F.slice(below, at, FANOUT), ""), 256))
        trees = trees.withColumn(f"level{i + 1}", F.when(_has_parents(i), above).otherwise(below))
    return trees


def _has_parents(level: int) -> Column:
    """A tree ends at the level that has one node."""
    return F.col("size") > FANOUT ** level


def _grown(leaves: DataFrame, folder: str | None) -> list[DataFrame]:
    """The stored levels from the leaves to the roots."""
    spark, levels = leaves.sparkSession, []
    while True:
        if folder is None:
            levels.append(saved(leaves))
        else:
            leaves.write.parquet(path := f"{folder}/level={len(levels)}")
            levels.append(spark.read.schema(leaves.schema).parquet(path))
        if (levels[-1].agg(F.max("size")).first()[0] or 0) <= 1:
            return levels
        leaves = _subtrees(levels[-1]).select("tree", F.col("subtree").alias("at"), F.col(f"level{STORED_EVERY}")[0].alias("digest"),
                                              F.expr(f"(size + {SUBTREE - 1}) div {SUBTREE}").alias("size"))


def _descended(levels: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """The lowest level's nodes with their proofs; ``tops(tree, at, above, ...)`` holds those of the highest nodes."""

    def step(level: int, at: Column) -> Column:
        """Siblings of the node that stands above position ``at`` of the stored nodes."""
        place = F.floor(at / FANOUT ** level).cast("int")
        first, nodes = place - place % FANOUT, F.col(f"level{level}")
        return F.struct(F.array_join(F.slice(nodes, first + 1, place - first), "").alias("before"),
                        F.array_join(F.slice(nodes, place + 2, first + FANOUT - 1 - place), "").alias("after"))

    for level in reversed(levels):
        others = [c for c in level.columns if c not in ("tree", "at", "size")]
        trees = _subtrees(level).join(tops.withColumnRenamed("at", "subtree"), ["tree", "subtree"])
        own = F.transform("nodes", lambda node, at: F.struct(
            node.alias("node"), F.filter(F.array(*[F.when(_has_parents(i), step(i, at)) for i in range(STORED_EVERY)]),
                                         lambda s: s.isNotNull()).alias("steps")))
        nodes = trees.select("tree", "size", "above", *carried, F.inline(own))
        tops = nodes.select("tree", "size", "node.at", *[F.col("node")[c].alias(c) for c in others], *carried,
                            F.concat("steps", "above").alias("proof"))
        if level is not levels[0]:
            tops = tops.select("tree", "at", *carried, F.col("proof").alias("above"))
    return tops


def verify_rows(docs: DataFrame, columns: list[str], received: dict[str, str] | None = None, tree: str = "lang",
                doc_id: str = "doc_id", folder: str | None = None) -> DataFrame:
    """Records ``docs`` in a manifest and tells which rows arrived as they were recorded.

    ``received`` names, for some of the ``columns`` that count, the column with the value that arrived;
    all others arrived unchanged. Returns ``(doc_id, leaf, subroot, root, proof, folded_root, verified)``,
    a row for each of ``docs``: ``folded_root`` is what the received row and the recorded proof lead to, and
    ``verified`` says whether that is the root. NULL ids come first in their tree, equal ids are ordered by
    digest, and equal rows have neighbouring leaves. An empty table gives no rows. Other columns are not read.
    """
    arrived = row_digest(F.col((received or {}).get(c, c)) for c in columns)
    leaves = docs.select(F.col(tree).cast("string").alias("tree"), F.col(doc_id).alias("id"), row_digest(map(F.col, columns)).alias("digest"),
                         arrived.alias("arrived"))
    proofs = Manifest.build(leaves, folder).proofs().withColumn("folded_root", folded(F.col("arrived"), F.col("proof")))
    return proofs.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
