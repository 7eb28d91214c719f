"""Finding benchmark passages in training text, also where some of their words were changed.

Spaced seeds are fixed masks over a window of tokens; a seed's hash ignores the masked positions,
so a changed word there does not hide the match. Windows of benchmark items and of documents that
share a seed hash are laid over each other, and the tokens around the seed are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfare.llm.slots import in_slots, slot_table
from gridfare.scratch import saved

#: Each 1 is a token that must agree, each 0 one that may differ.
SEEDS = ("11101011011", "11011110101", "10111101101")
SPAN = len(SEEDS[0])
#: Tokens compared on either side of a seed.
REACH = 24
#: A changed word costs as much as four equal ones earn: what scores above 0 agrees in 80 % of its words.
CHANGE_COST = 4
MIN_OVERLAP = 12
#: An item, or so many words of a longer one, is also found if 80 % of its words agree.
STRETCH = 20
#: Items shorter than a seed are found whole. Still shorter ones, such as "yes", stand in ordinary text.
SHORTEST = 5

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = bytes.maketrans(_CAPITALS + _MARKS, _CAPITALS.lower() + b" " * len(_MARKS))
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(SPAN)], np.uint64)


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the text's words, without case and ASCII punctuation."""
    words = (text or "").encode().translate(_PLAIN).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seed_hashes(tokens: np.ndarray, mask: str) -> np.ndarray:
    """The hash of each window of ``tokens`` under one mask."""
    n = max(0, len(tokens) - len(mask) + 1)
    total = np.full(n, int(mask, 2), np.uint64)
    for at, kept in enumerate(mask):
        if kept == "1":
            total += tokens[at:at + n] * _FACTORS[at]
    total ^= total >> np.uint64(32)
    total *= _FACTORS[0]
    return total ^ (total >> np.uint64(29))


def seeded_windows(texts: DataFrame, key: str, text: str, slots: np.ndarray | None = None, short: tuple[int, ...] = ()) -> DataFrame:
    """``(id, hash, before, around)``: seeds with the tokens around them, ``before`` of which come first.

    With ``slots`` only windows whose hash may be in that table are returned, also those of the ``short``
    lengths. Without, a text shorter than a seed is one window.
    """
    shared = None if slots is None else texts.sparkSession.sparkContext.broadcast(slots)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, value in zip(batch.column(0), batch.column(1)):
                tokens = token_hashes(value.as_py())
                narrow = tokens.astype(np.uint32).view(np.int32)
                hashes, places = [], []
                lengths = short if shared is not None else (len(tokens),) if SHORTEST <= len(tokens) < SPAN else ()
                for mask in (*SEEDS, *("1" * n for n in lengths)):
                    found = seed_hashes(tokens, mask)
                    at = np.arange(len(found)) if shared is None else np.flatnonzero(in_slots(shared.value, found))
                    hashes.append(found[at])
                    places.append(at)
                at = np.concatenate(places)
                for part in range(0, len(at), 10_000):  # a very long text may have many
                    some = at[part:part + 10_000].tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row_id.as_py()] * len(some), batch.schema.field(0).type),
                        pa.array(np.concatenate(hashes)[part:part + 10_000].view(np.int64)),
                        pa.array([min(i, REACH) for i in some], pa.int32()),
                        pa.array([narrow[max(0, i - REACH):i + SPAN + REACH] for i in some], pa.list_(pa.int32())),
                    ], ["id", "hash", "before", "around"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(F.col(key), F.col(text)).mapInArrow(
        windows, f"id {kind}, hash long, before int, around array<int>")


def overlap(a: Column, a_before: Column, b: Column, b_before: Column, stretch: Column) -> Column:
    """``(best, same)`` of two token arrays aligned at their seed.

    ``best`` scores the best stretch, equal tokens less the changes' cost; ``same`` is the most equal
    tokens in any ``stretch`` neighbouring ones.
    """
    lead = F.least(a_before, b_before)
    length = lead + F.least(F.size(a) - a_before, F.size(b) - b_before)
    same = F.zip_with(F.slice(a, a_before - lead + 1, length), F.slice(b, b_before - lead + 1, length),
                      lambda x, y: F.when(x == y, 1).otherwise(0))
    # Each token comes with the one that leaves the stretch as it enters.
    moves = F.zip_with(same, F.slice(F.concat(F.array_repeat(F.lit(0), stretch), same), F.lit(1), length),
                       lambda x, y: F.struct(x.alias("enters"), y.alias("leaves")))
    start = F.struct(*[F.lit(0).alias(c) for c in ("here", "best", "now", "same")])

    def step(state: Column, move: Column) -> Column:
        here = F.greatest(state["here"] + move["enters"] * (1 + CHANGE_COST) - CHANGE_COST, F.lit(0))
        now = state["now"] + move["enters"] - move["leaves"]
        return F.struct(here.alias("here"), F.greatest(state["best"], here).alias("best"),
                        now.alias("now"), F.greatest(state["same"], now).alias("same"))

    return F.aggregate(moves, start, step, lambda state: F.struct(state["best"].alias("best"), state["same"].alias("same")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, item_id, overlap)`` for each document that holds a passage of a benchmark item.

    ``overlap`` scores the best stretch around any shared seed. It is at least ``MIN_OVERLAP``, or 80 % of
    the item's words agree, or of ``STRETCH`` neighbouring ones. Items of fewer words than a seed spans
    must stand in the document word for word; those under ``SHORTEST`` words, NULL and empty ones among
    them, never match. Repeated rows of either table give one row for their ids. Other columns are not read.
    """
    items = saved(seeded_windows(benchmark, item_id, item_text))
    short = items.where(F.size("around") < SPAN).select(F.size("around").alias("n")).distinct().collect()
    found = seeded_windows(docs, doc_id, text, slot_table(items), tuple(r.n for r in short))
    items = items.select(F.col("id").alias("item_id"), "hash", F.col("before").alias("item_before"),
                         F.col("around").alias("item_around")).distinct()
    stretch = F.least(F.size("item_around"), F.lit(STRETCH))
    score = overlap(F.col("around"), F.col("before"), F.col("item_around"), F.col("item_before"), stretch)
    return (found.join(items, "hash").select(F.col("id").alias("doc_id"), "item_id", score.alias("score"), stretch.alias("stretch"))
            .where((F.col("score.best") >= MIN_OVERLAP) | (5 * F.col("score.same") >= 4 * F.col("stretch")))
            .groupBy("doc_id", "item_id").agg(F.max("score.best").cast("long").alias("overlap")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage; rows with a NULL id stay."""
    leaks = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(saved(leaks), "doc_id", "left_anti")
