"""Phrases whose words stand together more often than on their own, found by sampling first.

A phrase can only be frequent if all its parts are. A sample of the documents proposes phrases; a pass
over all of them then counts, exactly, every word and every phrase whose two longest parts were
proposed, which takes in the negative border: the shortest phrases that were not. Where one of the
border turns out frequent, phrases that contain it may have been left out, so a further pass counts
those and what extends them, until nothing is left out. The sample thus decides how many passes it takes, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfare.llm.slots import SLOT_BITS, in_slots, slot_table
from gridfare.scratch import saved

#: Words that a task counts at once, and bytes of text that it splits into words at once.
CHUNK_WORDS, CHUNK_BYTES = 1 << 19, 1 << 21
SLOT_BYTES = 1 << (SLOT_BITS - 3)
#: Bits of a hash that are shuffled. Phrases that share them are counted together, which can only propose too many.
SENT_BITS = 39
#: Parts that the candidates of a language are ranked in before all of them are.
RANKED_APART = 64
#: No UTF-8 text holds this byte.
BREAK = b"\xff"
#: A-Z in lower case, tabs as spaces, and breaks for the marks between pieces, which no phrase spans.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)


class Words(dict):
    """Numbers the words in the order in which they turn up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _stretches(text: bytes) -> Iterator[bytes]:
    """A long text in parts that end between pieces."""
    start = 0
    while start < len(text):
        end = text.find(BREAK, start + CHUNK_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _phrases(word_hashes: np.ndarray, ids: np.ndarray, max_words: int,
             tables: list[np.ndarray | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For each length, the phrases in ``ids`` whose two longest parts the first of the tables holds.

    Gives the length, then for each phrase its hash, count and first place, whether it was counted
    before, which is if both parts are in another table, and which tables hold the phrase itself.
    """

    def held(hashes: np.ndarray) -> list[np.ndarray]:
        return [np.ones(len(hashes), bool) if table is None else in_slots(table, hashes) for table in tables]

    counts = np.bincount(ids, minlength=len(word_hashes))
    counts[0] = 0
    flags = held(word_hashes)
    for flag in flags:
        flag[0] = False  # no phrase spans a break
    first = np.zeros(len(counts), np.int64)
    first[ids[::-1]] = np.arange(len(ids))[::-1]
    yield 1, word_hashes, counts, first, np.full(len(counts), len(tables) > 1), flags
    phrase, hashes = ids, word_hashes  # the phrase that starts at each word, -1 if it is not counted
    for length in range(2, max_words + 1):
        here, following = phrase[:-1], phrase[1:]
        at = np.flatnonzero((here >= 0) & (following >= 0) & flags[0][here] & flags[0][following])
        if not len(at):
            return
        keys, first, inverse, counts = np.unique(here[at] * len(word_hashes) + ids[at + length - 1], return_index=True,
                                                 return_inverse=True, return_counts=True)
        first = at[first]
        counted_before = [flag[here[first]] & flag[following[first]] for flag in flags[1:]]
        known = np.logical_or.reduce(counted_before) if counted_before else np.zeros(len(keys), bool)
        hashes = (hashes[keys // len(word_hashes)] ^ np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15) + word_hashes[keys % len(word_hashes)]
        hashes ^= hashes >> np.uint64(29)
        phrase = np.full(len(here), -1)
        phrase[at] = inverse
        flags = held(hashes)
        for flag, counted in zip(flags[1:], counted_before):
            flag &= counted  # another phrase may share the slot of one that was never reached
        if len(flags) > 1:
            flags[0] |= ~known  # may be frequent, so longer ones are counted in the same pass
        yield length, hashes, counts, first, known, flags


def _each_chunk(docs: DataFrame, max_words: int, tables: list[np.ndarray | None], give, schema: str) -> DataFrame:
    """What ``give(lang, words, ids, phrases)`` makes of every chunk of ``docs(lang, text)``."""
    packed = [None if table is None else pa.compress(table, codec="zstd", asbytes=True) for table in tables]
    sent = docs.sparkSession.sparkContext.broadcast(packed)  # mostly empty unless there are very many phrases

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, tuple[Words, list[np.ndarray]]] = {}
        total = 0
        held = [None if table is None else np.frombuffer(pa.decompress(table, SLOT_BYTES, "zstd"), np.uint64) for table in sent.value]

        def all_waiting() -> Iterator[pa.RecordBatch]:
            for lang, (words, parts) in waiting.items():
                seed = xxhash.xxh3_64_intdigest(lang)
                hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))
                ids = np.concatenate(parts)
                yield from give(lang, words, ids, _phrases(hashes, ids, max_words, held))
            waiting.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                for part in _stretches((text.as_py() or b"").translate(_PLAIN)):
                    found = part.replace(BREAK, b" " + BREAK + b" ").split()
                    words, ids = waiting.setdefault(lang, (Words({BREAK: 0}), []))
                    ids.append(np.fromiter(map(words.__getitem__, found), np.int64, len(found)))
                    ids.append(np.zeros(1, np.int64))
                    total += len(found)
                    if total >= CHUNK_WORDS:
                        yield from all_waiting()
                        total = 0
        yield from all_waiting()

    return docs.select("lang", "text").mapInArrow(chunks, schema)


def count_hashes(docs: DataFrame, max_words: int, proposed: np.ndarray | None = None, earlier: list[np.ndarray] | None = None) -> DataFrame:
    """``(hash, missed, count)`` of the words and phrases in all of ``docs`` that earlier passes did not count.

    Phrases count if both their longest parts are ``proposed``; ``missed`` marks those that are not
    proposed themselves, so that longer ones with them are not counted. Both are shuffled as one short
    number, since these rows are most of what the passes write.
    """

    def give(lang: str, words: Words, ids: np.ndarray, phrases: Iterator) -> Iterator[pa.RecordBatch]:
        for length, hashes, counts, _, known, flags in phrases:
            new = np.flatnonzero(~known & (counts > 0))
            missed = ~flags[0][new] & (length < max_words)
            keys = (hashes[new] % np.uint64(1 << SENT_BITS)).astype(np.int64) * 2 + missed
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts[new].astype(np.int64))], ["key", "count"])

    counted = _each_chunk(docs, max_words, [proposed, *(earlier or [])], give, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
    return counted.select(F.shiftright("key", 1).alias("hash"), (F.col("key") % 2 == 1).alias("missed"), "count")


def count_texts(docs: DataFrame, max_words: int, wanted: np.ndarray) -> DataFrame:
    """``(lang, phrase, words, count)`` of the phrases in all of ``docs`` whose hashes, and those of their parts, are wanted.

    The empty phrase has the number of all words of its language.
    """
    columns = ["lang", "phrase", "words", "count"]

    def give(lang: str, words: Words, ids: np.ndarray, phrases: Iterator) -> Iterator[pa.RecordBatch]:
        texts = pa.array(list(words), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([""]), pa.array([0], pa.int32()), pa.array([np.count_nonzero(ids)], pa.int64())], columns)
        for length, _, counts, first, _, flags in phrases:
            found = np.flatnonzero(flags[0])
            parts = [texts.take(pa.array(ids[first[found] + i])) for i in range(length)]
            joined = pc.binary_join_element_wise(*parts, b" ").cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), joined, pa.array(np.full(len(found), length, np.int32)),
                                              pa.array(counts[found].astype(np.int64))], columns)

    counted = _each_chunk(docs, max_words, [wanted], give, "lang string, phrase string, words int, count long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, share: float) -> DataFrame:
    """``(lang, phrase, words, count)``: all phrases of up to ``max_words`` words found ``min_count`` times.

    The empty phrase has the number of all words of its language. ``share`` of the documents are sampled.
    Passes count hashes, which take little room; a last one counts the texts behind the frequent ones, so
    that texts with a common hash stay apart.
    """
    in_sample = max(2, round(0.6 * min_count * share))
    tables = [slot_table(count_hashes(docs.sample(share, seed=1), max_words).where(F.col("count") >= in_sample))]
    found: list[DataFrame] = []
    while not found or not found[-1].where("missed").isEmpty():
        if found:
            tables.append(slot_table(reduce(DataFrame.unionByName, found)))
        found.append(saved(count_hashes(docs, max_words, tables[-1], tables[:-1]).where(F.col("count") >= min_count)))
    texts = count_texts(docs, max_words, slot_table(reduce(DataFrame.unionByName, found)))
    return saved(texts.where((F.col("count") >= min_count) | (F.col("words") == 0)))


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000, covered: int = 80, share: float = 0.1,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it falls into at the cut that binds least, and ``n``
    all words of the language; ``score`` is a million times the share ``2a / (l + r)``, rounded down. Phrases
    that stand in a longer one at least ``covered`` times in a hundred are left out. Words are parted by
    spaces and tabs, with A-Z in lower case, and phrases do not span punctuation or line ends. A NULL
    language is ``und``; NULL and empty texts have no words. Equal rows count each. Ties go to the more
    frequent phrase, then to the first in byte order. Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    phrases = frequent_phrases(texts, min_count, max_words, share)
    several = phrases.where("words > 1").withColumnRenamed("count", "a")

    parts = several.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumn(
        "first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    counts = phrases.where("words > 0")
    cuts = (parts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
            .withColumn("score", F.expr("2000000 * cast(a AS decimal(20, 0)) div (cast(l AS decimal(20, 0)) + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    stretches = [F.struct(F.lit(i).alias("at"), F.lit(n).alias("n")) for n in range(2, max_words) for i in range(max_words - n + 1)]
    inner = several.where("words > 2").select("lang", "a", "words", F.split("phrase", " ").alias("all"), F.explode(F.array(*stretches)).alias("s")).where(
        "s.n < words AND s.at + s.n <= words")
    longer = inner.groupBy("lang", F.expr("array_join(slice(all, s.at + 1, s.n), ' ')").alias("phrase")).agg(F.max("a").alias("longest"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        f"longest IS NULL OR 100 * cast(longest AS decimal(20, 0)) < {covered} * cast(a AS decimal(20, 0))")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART)).alias("apart"))
    for groups in (["lang", "apart"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
