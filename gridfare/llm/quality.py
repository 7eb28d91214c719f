"""A quality filter: how surprising a text is to a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over unfolded characters, one for each language.
It grows with the text, so it is never in one place: counts, contexts and probabilities are tables joined
by language and n-gram. They hold every n-gram of every document, also those that trusted text never shows,
and each part of the documents gets the surprise of its own n-grams back. Texts travel once, compressed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfare.llm.slots import in_slots, slot_table
from gridfare.scratch import saved

ORDER = 5
#: Without any text, all code points are equally likely.
CODE_POINTS = 0x110000
#: Symbols in a passage; a document is also judged by its most surprising passages.
PASSAGE = 8
#: A text's peak is that of its most surprising section of so many symbols, leaving out one section in
#: ``SPARED``: long texts have more sections, and so more chances of a rare word.
SECTION, SPARED = 1024, 8
CHUNK = 1 << 20
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64)) for i in range(ORDER)]


def symbols(text: str | None) -> np.ndarray:
    """The text's code points between white space, which the first n-grams reach into. All digits count as 0."""
    points = np.frombuffer((" " * (ORDER - 1) + (text or "").replace("\0", " ") + " ").encode("utf-32-le"), np.uint32)
    return np.where((points >= ord("0")) & (points <= ord("9")), np.uint32(ord("0")), points)


def ngrams(points: np.ndarray) -> np.ndarray:
    """A hash of each run of ``ORDER`` code points."""
    n = len(points) - ORDER + 1
    codes = np.zeros(n, np.uint64)
    for i, factor in enumerate(_FACTORS):
        codes += points[i:i + n] * factor
    return codes


def summed(codes: np.ndarray, n: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each code once, with the sum of its ``n`` and one of its ``grams``."""
    order = np.argsort(codes)
    codes = codes[order]
    new = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[new], np.add.reduceat(n[order], new), grams[order[new]]


class Counter:
    """Counts the n-grams of texts a chunk at a time."""

    def __init__(self):
        self.waiting, self.size = {True: [], False: []}, {True: 0, False: 0}
        self.tables, self.rows, self.merged = [], 0, 0

    def add(self, text: str | None, counts: bool) -> None:
        points = symbols(text)
        self.waiting[counts].append(points)
        self.size[counts] += len(points)
        if self.size[counts] >= CHUNK:
            self.count(counts)

    def count(self, counts: bool) -> None:
        points = np.concatenate(self.waiting[counts])
        ends = np.cumsum([len(p) for p in self.waiting[counts]])
        within = np.ones(len(points), bool)
        within[(ends[:, None] - np.arange(1, ORDER)).ravel()] = False
        for at in range(0, len(points) - ORDER + 1, CHUNK):
            some = points[at:at + CHUNK + ORDER - 1]
            places = np.flatnonzero(within[at:at + len(some) - ORDER + 1])
            if len(places):
                codes, n, places = summed(ngrams(some)[places], np.full(len(places), int(counts)), places)
                self.tables.append((codes, n, some[places[:, None] + np.arange(ORDER)]))
                self.rows += len(codes)
        self.waiting[counts], self.size[counts] = [], 0
        if self.rows > 2 * self.merged + CHUNK:
            self.merge()

    def merge(self) -> None:
        self.tables = [summed(*map(np.concatenate, zip(*self.tables)))]
        self.rows = self.merged = len(self.tables[0][0])

    def result(self) -> tuple[np.ndarray, list[str]]:
        for counts, waiting in self.waiting.items():
            if waiting:
                self.count(counts)
        self.merge()
        _, n, grams = self.tables[0]
        return n, np.ascontiguousarray(grams).view(f"<U{ORDER}").ravel().tolist()


def in_contexts(grams: DataFrame, n: Column, *others: Column) -> DataFrame:
    """``(lang, gram, n, total, n1, n2, n3)`` and others: with the sum of ``n`` over the n-grams that differ
    in the last symbol only, and how many of these have an ``n`` of 1, 2 and more."""
    counted = (grams.withColumn("context", F.expr("left(gram, char_length(gram) - 1)")).repartition("lang", "context")
               .groupBy("lang", "context", "gram").agg(n.alias("n"), *others))
    alike = Window.partitionBy("lang", "context")
    return saved(counted.select("*", F.sum("n").over(alike).alias("total"), F.count_if(F.col("n") == 1).over(alike).alias("n1"),
                                F.count_if(F.col("n") == 2).over(alike).alias("n2"), F.count_if(F.col("n") > 2).over(alike).alias("n3")).drop("context"))


def count_ngrams(docs: DataFrame, slots: Broadcast | None = None) -> DataFrame:
    """The n-grams of ``docs(lang, text)`` as in ``in_contexts``, with the ``parts`` of ``docs`` that hold them.

    With ``slots``, only rows whose ``hash`` is in that table count; n-grams of the others may have an ``n`` of 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(Counter)
        for batch in batches:
            counts = np.ones(batch.num_rows, bool)
            if slots is not None:
                counts = batch.column(3).is_valid().to_numpy(False) & in_slots(slots.value, batch.column(3).fill_null(0).to_numpy().view(np.uint64))
            for part, lang, text, learned in zip(*(batch.column(c) for c in range(3)), counts.tolist()):
                counters[part.as_py(), lang.as_py() or ""].add(text.as_py(), learned)
        for part, lang in list(counters):
            n, grams = counters.pop((part, lang)).result()
            for at in range(0, len(n), CHUNK):
                some = grams[at:at + CHUNK]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(some), pa.int32()), pa.array([lang] * len(some), pa.string()),
                                                  pa.array(some, pa.string()), pa.array(n[at:at + CHUNK], pa.int64())], ["part", "lang", "gram", "n"])

    hashes = [] if slots is None else ["hash"]
    found = docs.select(F.spark_partition_id().alias("part"), "lang", "text", *hashes).mapInArrow(count, "part int, lang string, gram string, n long")
    return in_contexts(found, F.sum("n"), F.collect_list("part").alias("parts"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``(lang, gram, p, parts)``: the probability of each n-gram's last symbol after the others.

    The longest n-grams count their occurrences, shorter ones the different symbols before them.
    Languages in which nothing was counted are left out.
    """
    sized = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):
        sized[size] = in_contexts(sized[size + 1].select("lang", F.expr(f"right(gram, {size})").alias("gram"), "n"), F.count_if(F.col("n") > 0))
    below = None
    for size in range(1, ORDER + 1):
        times = sized[size].groupBy("lang").agg(*[F.count_if(F.col("n") == k).alias(f"t{k}") for k in (1, 2, 3, 4)], F.max("n").alias("most"))
        y = F.try_divide("t1", F.col("t1") + 2 * F.col("t2"))
        # Where a count of counts is 0, as in tiny samples, the estimate fails and a half is taken off.
        off = [F.coalesce(F.when(y.isNotNull() & (F.col(f"t{k}") > 0) & (F.col(f"t{k + 1}") > 0),
                                 F.greatest(k - F.try_divide((k + 1) * y * F.col(f"t{k + 1}"), f"t{k}"), F.lit(0.05))), F.lit(0.5)).alias(f"d{k}")
               for k in (1, 2, 3)]
        # One short row for each language goes to the n-grams, which would otherwise meet in one task a language.
        grams = sized[size].join(F.broadcast(times.where("most > 0").select("lang", *off)), "lang")
        if below is None:
            grams = grams.withColumn("lower", F.lit(1 / CODE_POINTS))
        else:
            grams = grams.withColumn("shorter", F.expr(f"right(gram, {size - 1})")).join(below, ["lang", "shorter"])
        p = F.expr("""CASE WHEN total = 0 THEN lower ELSE
            (n - CASE n WHEN 0 THEN 0 WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END + (n1 * d1 + n2 * d2 + n3 * d3) * lower) / total END""")
        below = grams.select("lang", F.col("gram").alias("shorter"), p.alias("lower"), *(["parts"] if size == ORDER else []))
    return below.withColumnsRenamed({"shorter": "gram", "lower": "p"})


def packed(batch: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpacked(column: pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    for value in column:
        yield from pa.ipc.open_stream(value.as_buffer())


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows, whose first columns are ``part`` and ``of``, together by these."""
    for batch in batches:
        rows = defaultdict(list)
        for row, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            rows[key].append(row)
        rest = batch.select(range(2, batch.num_columns))
        for (part, of), held in rows.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([of], pa.string()), pa.array([packed(rest.take(pa.array(held)))], pa.binary())],
                                             ["part", "of", "packed"])


def score(text: str | None, codes: np.ndarray, bits: np.ndarray) -> tuple[float, float]:
    """Perplexity and peak of a text, from the bits of surprise of its n-grams."""
    points = symbols(text)
    n, total, peaks = len(points) - ORDER + 1, 0.0, []
    for at in range(0, n, CHUNK):
        wanted = ngrams(points[at:at + CHUNK + PASSAGE + ORDER - 2])
        place = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
        if (codes[place] != wanted).any():
            raise RuntimeError("the documents changed between two reads")
        sums = np.concatenate(([0.0], np.cumsum(bits[place], dtype=np.float64)))
        total += sums[min(CHUNK, len(sums) - 1)]
        width = min(PASSAGE, len(sums) - 1)
        passages = (sums[width:] - sums[:-width]) / width
        peaks.append(np.maximum.reduceat(passages, np.arange(0, len(passages), SECTION)))
    sections = np.sort(np.concatenate(peaks))
    return 2 ** (total / n), 2 ** float(sections[-1 - len(sections) // SPARED])


def surprise(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``(doc_id, lang, perplexity, peak)`` for each row of ``docs(doc_id, lang, text)``, whose n-grams ``model`` holds.

    ``perplexity`` is over the whole text, ``peak`` over its most surprising ``PASSAGE`` symbols,
    in long texts after the worst eighth of their sections is left out.
    Both are NULL for a language that the model does not know.
    """
    kind = "part int, of string, packed binary"
    texts = docs.select(F.spark_partition_id().alias("part"), F.coalesce("lang", F.lit("")).alias("of"), "doc_id", "lang", "text").mapInArrow(by_part, kind)
    bits = model.select(F.explode("parts").alias("part"), F.col("lang").alias("of"), "gram", (-F.log2("p")).cast("float").alias("bits")).mapInArrow(by_part, kind)

    def scores(texts: pa.Table, grams: pa.Table) -> pa.Table:
        found, known = [], list(unpacked(grams.column("packed")))
        if known:
            points = np.frombuffer("".join("".join(b.column(0).to_pylist()) for b in known).encode("utf-32-le"), np.uint32)
            codes = ngrams(points)[::ORDER]
            order = np.argsort(codes)
            codes, bits = codes[order], np.concatenate([b.column(1).to_numpy() for b in known])[order]
        for batch in unpacked(texts.column("packed")):
            scored = [score(text.as_py(), codes, bits) if known else (None, None) for text in batch.column(2)]
            found.append(pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x[0] for x in scored], pa.float64()),
                                                     pa.array([x[1] for x in scored], pa.float64())], ["doc_id", "lang", "perplexity", "peak"]))
        return pa.Table.from_batches(found)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.groupBy("part", "of").cogroup(bits.groupBy("part", "of"))
            .applyInArrow(scores, f"doc_id {kind}, lang string, perplexity double, peak double"))


def with_hashes(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, Broadcast]:
    """``docs`` with a ``hash``, and a table that holds it for the rows whose ``doc_id`` is in ``ids`` and no others.

    So texts need not be shuffled to learn which are in ``ids``. The few other rows that share a slot have no hash.
    """
    ids = ids.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"))
    slots = docs.sparkSession.sparkContext.broadcast(slot_table(ids.select(F.xxhash64("doc_id").alias("hash"))))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0]).filter(pa.array(in_slots(slots.value, batch.column(1).to_numpy().view(np.uint64))))

    kind = docs.schema["doc_id"].dataType.simpleString()
    others = (docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("doc_id").alias("hash")).mapInArrow(held, f"doc_id {kind}")
              .join(ids, "doc_id", "left_anti").distinct())
    docs = docs.join(saved(others).withColumn("other", F.lit(True)), "doc_id", "left")
    return docs.withColumn("hash", F.when(F.col("doc_id").isNotNull() & F.col("other").isNull(), F.xxhash64("doc_id"))).drop("other"), slots


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, held_out: int = 4) -> DataFrame:
    """``(doc_id, lang, perplexity, peak, keep)`` for each row of ``docs(doc_id, lang, text)``.

    ``trusted(doc_id)`` names documents of known good quality. The model learns from all of them but
    one in ``held_out``, chosen by hash; on those the thresholds are set. A document is rejected if
    its perplexity lies above the ``quantile`` of trusted documents in its language, or its peak above that
    of those which are left.
    Languages without trusted text reject nothing; NULL is the same language as an empty name. NULL and
    empty texts count as white space. Repeated rows keep a row each. ``docs`` is read more than once and
    must give the same rows in the same partitions each time, as tables do.
    """
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(held_out)) == 0
    ids = trusted.select("doc_id").distinct()
    docs = docs.select("doc_id", "lang", "text")
    scored = saved(surprise(docs, kneser_ney(count_ngrams(*with_hashes(docs, ids.where(~aside))))))
    held = scored.join(ids.where(aside), "doc_id", "left_semi").withColumn("of", F.coalesce("lang", F.lit("")))
    most = held.groupBy("of").agg(F.percentile_approx("perplexity", quantile, 10_000).alias("most"))
    # Texts over the first limit, such as those in another language than they say, would lift the second.
    limits = held.join(F.broadcast(most), "of").groupBy("of", "most").agg(
        F.percentile_approx(F.when(F.col("perplexity") <= F.col("most"), F.col("peak")), quantile, 10_000).alias("most_peak"))
    above = (F.col("perplexity") > F.col("most")) | (F.col("peak") > F.col("most_peak"))
    return scored.join(limits, F.coalesce("lang", F.lit("")) == F.col("of"), "left").select(
        "doc_id", "lang", "perplexity", "peak", (~F.coalesce(above, F.lit(False))).alias("keep"))
