"""Near-duplicate documents by SimHash.

A text's fingerprint holds, for each of 64 bits, what most of its shingles' hashes have there, so
similar texts differ in few bits. Pairs within a distance are found by the pigeonhole principle:
cut into ``distance + 2`` blocks, two fingerprints that differ in at most ``distance`` bits agree
on at least two blocks, so joining on every pair of blocks misses none.

Tables of fingerprints grow with the documents, so all joins shuffle them: sent to every executor, several
of them at once would fill the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfare.llm.components import connected_components
from gridfare.scratch import saved

#: Shingles hashed at once, which bounds the memory that a very long text takes.
SHINGLE_CHUNK = 1 << 16
#: Fingerprints that share a block key are compared in pairs up to this many; a larger group is
#: linked through common neighbours instead, whose number grows in proportion to the group.
PAIRED_GROUP = 200


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text; 0 if it has no words. Fewer words than a shingle count as one."""
    words = (text or "").encode().lower().split()  # bytes: lowers A-Z and splits on ASCII white space only
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLE_CHUNK):
        spans = zip(starts[at:min(n, at + SHINGLE_CHUNK)].tolist(), ends[at:at + SHINGLE_CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every row as a signed 64-bit number."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(of, f"doc_id {kind}, bits long")


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)``, some of them repeated, that connect exactly the fingerprints of ``prints(bits)`` within ``distance`` bits.

    ``prints`` holds distinct values. Groups of up to ``PAIRED_GROUP`` values that share a block
    key give every close pair. In larger ones each value is linked to the least value that shares a
    neighbour with it within half the distance: any two such values are close, and any two close
    values share one, so the same values end up connected.
    """
    cuts = np.linspace(0, 64, distance + 3).astype(int).tolist()
    blocks = [((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("bits").bitwiseAND(F.lit(m)).alias("value"))
                     for i, m in enumerate(signed)])
    keyed = prints.select("bits", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    shared = saved(keyed.join(sizes.hint("merge"), "key"), prints.count() * len(masks))
    pairs = (shared.where(F.col("count") <= PAIRED_GROUP).groupBy("key").agg(F.sort_array(F.collect_list("bits")).alias("all"))
             .select(F.explode("all").alias("a"), "all")
             .select("a", F.explode(F.filter("all", lambda b: (b > F.col("a")) & (
                 F.bit_count(b.bitwiseXOR(F.col("a"))) <= distance))).alias("b")))
    crowded = shared.where(F.col("count") > PAIRED_GROUP).select("bits").distinct()
    return pairs.unionByName(_common_neighbours(crowded, distance))


def _common_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Links through values within half the distance; with an odd distance one side reaches a bit further."""
    if distance % 2:
        raise ValueError("the distance must be even")
    flips = [sum(1 << i for i in flip) for r in range(distance // 2 + 1) for flip in combinations(range(64), r)]
    flips = F.lit(np.array(flips, np.uint64).view(np.int64).tolist())
    near = prints.select("bits", F.explode(flips).alias("flip")).select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("near"))
    least = near.groupBy("near").agg(F.min("bits").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return near.join(least.hint("merge"), "near").where("bits != b").select(F.col("bits").alias("a"), "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits (an even number) are linked;
    ``component_id`` is the least id that a document reaches through links, itself included. NULL,
    empty and blank texts have fingerprint 0, which is linked like any other. Repeated rows keep a
    row each. A NULL id stays NULL and is never a component's id unless the component has no other.
    """
    prints = saved(fingerprints(docs, shingle_words, doc_id, text))
    rows = prints.count()
    firsts = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), rows)
    linked = connected_components(close_pairs(firsts.select("bits"), distance)).withColumnRenamed("node", "bits")
    placed = firsts.join(linked.hint("merge"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    ids = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = saved(placed.join(ids.hint("merge"), "component").select("bits", "component_id"), rows)
    return prints.join(groups.hint("merge"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` that have the least id of their near-duplicate group.

    Rows without an id stay, as nothing tells which of them is which. Rows that repeat an id stay or go together.
    """
    groups = near_duplicates(docs, shingle_words, distance)
    kept = groups.where("doc_id = component_id OR doc_id IS NULL").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept.hint("merge"), docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
