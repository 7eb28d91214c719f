"""Exact duplicates, found by comparing whole texts in compressed tries.

Only texts whose length and content hash repeat can have copies; all others pass by. Each task inserts
those it reads into a trie, whose ends hold the copies' number and the row that stays, and hands on one
row for each different text, however many copies it read. These rows meet by length and hash, where
another trie tells equal texts from those that merely share a hash. A trie that outgrows its memory
hands on its largest subtree early; the later step brings such parts together again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfare.llm.slots import in_slots, slot_table
from gridfare.scratch import saved

#: Bytes of text that a task's trie holds before it hands on a subtree.
TRIE_BYTES = 64 << 20
#: Bytes of text that it hands on at once.
BATCH_BYTES = 4 << 20


class Node:
    """The end of an edge of a trie; ``found`` is what the text that ends here stands for, if one does."""

    __slots__ = ("label", "below", "found")

    def __init__(self, label: bytes):
        self.label, self.below, self.found = label, {}, None


class Trie:
    """Byte strings in a tree whose edges hold the stretches that no two of them part in."""

    def __init__(self):
        self.root, self.bytes = Node(b""), 0

    def at(self, text: bytes) -> Node:
        """The node where ``text`` ends, made if need be."""
        node, start = self.root, 0
        while start < len(text):
            child = node.below.get(text[start])
            if child is None:
                child = node.below[text[start]] = Node(text[start:])
                self.bytes += len(text) - start
                return child
            if not text.startswith(child.label, start):
                same = _shared(child.label, text, start)
                middle = node.below[text[start]] = Node(child.label[:same])
                child.label = child.label[same:]
                middle.below[child.label[0]] = child
                child = middle
            node, start = child, start + len(child.label)
        return node

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, object]]:
        """Removes the texts, or those that start with one byte, and gives each with what it stands for."""
        if first is None:
            waiting, self.root, self.bytes = [(b"", self.root)], Node(b""), 0
        else:
            waiting = [(b"", self.root.below.pop(first))]
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if first is not None:
                self.bytes -= len(node.label)
            if node.found is not None:
                yield text, node.found
            waiting += [(text, child) for child in node.below.values()]

    def largest(self) -> int:
        """The first byte of the subtree that holds the most bytes."""

        def held(node: Node) -> int:
            total, waiting = 0, [node]
            while waiting:
                node = waiting.pop()
                total += len(node.label)
                waiting += node.below.values()
            return total

        return max(self.root.below, key=lambda first: held(self.root.below[first]))


def _shared(label: bytes, text: bytes, start: int) -> int:
    """How many bytes ``label`` and ``text`` from ``start`` on have in common."""
    low, high = 0, min(len(label), len(text) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[start + low:start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _normal(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 with A-Z in lower case; NULL is empty."""
    return ((text.as_py() or b"").lower() for text in texts.cast(pa.binary()))


def _rank(doc_id: object, row: int) -> tuple:
    """The largest id stays, of equal ones the first row; NULL is the smallest."""
    return doc_id is not None, doc_id, -row


def _read(docs: DataFrame, doc_id: str, text: str, trie_bytes: int) -> DataFrame:
    """A row ``(row, doc_id, part, sha256)`` for each document, and one ``(part, size, keep_id, keep_row, length, hash, text)`` for each text of a trie."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(t), xxhash.xxh3_64_intdigest(t, len(t))) for t in _normal(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([h for _, h in found], pa.uint64()).view(pa.int64())],
                                             ["length", "hash"])

    repeated = docs.select(text).mapInArrow(hashes, "length long, hash long").groupBy("length", "hash").count().where("count > 1")
    slots = docs.sparkSession.sparkContext.broadcast(slot_table(repeated))
    kind = docs.schema[doc_id].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()

        def texts(ended: Iterator[tuple[bytes, tuple]]) -> Iterator[pa.RecordBatch]:
            waiting, held = [], 0
            for value, (part, size, (_, keep_id, keep_row)) in ended:
                waiting.append((None, None, part, None, size, keep_id, -keep_row, len(value), _signed(xxhash.xxh3_64_intdigest(value, len(value))), value))
                held += len(value) + 100
                if held > BATCH_BYTES:
                    yield _batch(waiting, types, names)
                    waiting, held = [], 0
            if waiting:
                yield _batch(waiting, types, names)

        for batch in batches:
            ids = batch.schema.field(1).type
            types = [pa.int64(), ids, pa.int64(), pa.string(), pa.int64(), ids, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            parts, digests = [], []
            values = list(_normal(batch.column(2)))
            found = pa.array([xxhash.xxh3_64_intdigest(t, len(t)) for t in values], pa.uint64()).to_numpy()
            for row, one, value, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), values, in_slots(slots.value, found)):
                digests.append(hashlib.sha256(value).hexdigest())
                if not held:
                    parts.append(None)
                    continue
                node = trie.at(value)
                part, size, best = node.found or (row, 0, _rank(one, row))
                node.found = part, size + 1, max(best, _rank(one, row))
                parts.append(part)
                while trie.bytes > trie_bytes:
                    yield from texts(trie.take(trie.largest()))
            n = len(parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(parts, pa.int64()), pa.array(digests)] + [pa.nulls(n, t) for t in types[4:]], names)
        yield from texts(trie.take())

    names = ["row", "doc_id", "part", "sha256", "size", "keep_id", "keep_row", "length", "hash", "text"]
    return docs.select(F.monotonically_increasing_id().alias("row"), doc_id, text).mapInArrow(
        rows, f"row long, doc_id {kind}, part long, sha256 string, size long, keep_id {kind}, keep_row long, length long, hash long, text binary")


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def merged_parts(texts: DataFrame) -> DataFrame:
    """``(part, keep_id, keep_row, size)``: what each part's text stands for in all parts of ``texts`` together."""
    kind = texts.schema["keep_id"].dataType.simpleString()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, key = Trie(), None

        def ended() -> Iterator[tuple]:
            for _, (parts, size, (_, keep_id, keep_row)) in trie.take():
                yield from ((part, keep_id, -keep_row, size) for part in parts)

        for batch in batches:
            types = [pa.int64(), batch.schema.field(4).type, pa.int64(), pa.int64()]
            rows = []
            for length, content, text, part, keep_id, keep_row, size in zip(*(c.to_pylist() for c in batch.columns)):
                if (length, content) != key:  # all texts of a length and hash are neighbours
                    rows += ended()
                    key = length, content
                node = trie.at(text)
                parts, total, best = node.found or ([], 0, _rank(keep_id, keep_row))
                parts.append(part)
                node.found = parts, total + size, max(best, _rank(keep_id, keep_row))
            if rows:
                yield _batch(rows, types, names)
        if key is not None:
            yield _batch(list(ended()), types, names)

    names = ["part", "keep_id", "keep_row", "size"]
    return (texts.select("length", "hash", "text", "part", "keep_id", "keep_row", "size").repartition("length", "hash")
            .sortWithinPartitions("length", "hash").mapInArrow(merge, f"part long, keep_id {kind}, keep_row long, size long"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal if they are after lowering A-Z; NULL counts as empty. Of equal ones the row with the
    largest id stays, ``keep_id``. NULL ids are the smallest, and where rows repeat an id just one of
    them is ``kept``. The digest is that of the lowered text. Other columns are not read.
    """
    read = saved(_read(docs, doc_id, text, trie_bytes))
    rows = read.where("row IS NOT NULL").select("row", "doc_id", "part", F.col("sha256").alias("text_sha256"))
    owners = saved(merged_parts(read.where("row IS NULL")))
    single = rows.where("part IS NULL").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                               F.lit(True).alias("kept"), "text_sha256")
    copies = rows.join(owners, "part").select("doc_id", "keep_id", F.col("size").alias("group_size"),
                                              (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
    return single.unionByName(copies)
