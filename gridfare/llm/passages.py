"""Passages that documents share, also with some words changed, added or left out.

Each document is sampled at its minimizers: of every ``WINDOW`` neighbouring k-mers of words the one
with the least hash, so a long enough shared stretch is sampled at the same words in both texts. Long
runs of words that start at the same places are sampled too, as any ``min_words`` equal words hold one.
A sampled seed that occurs more than once is linked to its first place and to the one before it, which
keeps the links as many as the seeds however often a passage is repeated. The links of two documents
that follow each other in both are chained, where a gap costs as much as it is long; a Fenwick tree
finds the best link to go on from. Only the words along a chain are then compared.

Both places may hold only pieces of a passage. Outside the passages found, equal words are therefore linked
again to the first place that holds ``min_words`` of them, and pairs of minimizers to the first place of both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfare.llm.slots import in_slots, slot_table
from gridfare.scratch import saved

KMER = 5
WINDOW = 8
#: Links at the same distance in both texts are one stretch if at most so many words lie between them, as
#: between two minimizers of equal text; a chain ends at a gap of more than ``NEAR`` words.
UNBROKEN, NEAR = WINDOW, 64
#: What each word of a gap takes off a chain, where a linked word adds 1.
GAP_COST = 0.05
#: Words compared beyond both ends of a chain.
MARGIN = 400
#: What a change takes off a passage, where an equal word adds 1. Stretches that have too many changes
#: with it are judged by the cost at which none can.
CHANGE_COST = 2
#: Places of one seed that are linked in one task. More are dealt out by document.
PLACES_TOGETHER = 10_000
#: Minimizers after each one that are paired with it.
PAIRED = 8
#: Texts whose seeds a task unpacks together, and seeds that are counted together.
ROWS_TOGETHER, COUNTED_TOGETHER = 1000, 1 << 19
RUN, ALONE = 0, 1
#: Stands for a text that has any such places.
WHOLE = 1 << 40
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(KMER)], np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _FACTORS[0]
    return hashes ^ (hashes >> np.uint64(29))


@lru_cache(1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(size, factor)) for factor in (_FACTORS[0], np.uint64(pow(int(_FACTORS[0]), -1, 1 << 64))))


def runs(hashes: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``length`` words that start at some of the places, and those places."""
    at = at[at + length <= len(hashes)]
    if not len(at):
        return np.zeros(0, np.uint64), at
    factors, inverse = powers(max(1 << 16, 1 << len(hashes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * factors[:len(hashes)])))
    return mixed((sums[at + length] - sums[at]) * inverse[at] + np.uint64(length)), at


def sample(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The minimizers' hashes and word positions."""
    n = len(hashes) - KMER + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    kmers = np.zeros(n, np.uint64)
    for i in range(KMER):
        kmers += hashes[i:i + n] * _FACTORS[i]
    kmers = mixed(kmers)
    if n > WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view(kmers, WINDOW)
        at = windows.argmin(axis=1) + np.arange(len(windows))  # never falls
        at = at[np.concatenate(([True], at[1:] != at[:-1]))]
    else:
        at = np.array([kmers.argmin()])
    return kmers[at], at


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_TOGETHER):
            yield batch.slice(start, ROWS_TOGETHER)


def unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that all values of a binary column hold, and how many each holds."""
    sizes = pc.binary_length(column).to_numpy() // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind), sizes.astype(np.int64)


def rows_of(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each number that ``unpacked`` gives, its row and its place there."""
    return np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def minimizer_places(gaps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(gaps, dtype=np.int64)))
    return sums[1:] - np.repeat(sums[np.cumsum(sizes) - sizes], sizes)


def hashed(docs: DataFrame, doc_id: str, text: str, run_words: int) -> DataFrame:
    """``(doc_id, marks, hashes, gaps)``: two bytes for each word, hashes of minimizers, then of the runs from the
    first of them on, and the words from each minimizer to the next, a byte each. Spark copies packed numbers much faster than arrays.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks, hashes, gaps = [], [], []
            for value in batch.column(1):
                words = word_hashes(value.as_py())
                found, at = sample(words)
                marks.append((words >> np.uint64(48)).astype(np.uint16).tobytes())
                hashes.append(np.concatenate((found, runs(words, at, run_words)[0])).tobytes())
                gaps.append(np.diff(at, prepend=0).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.binary()) for c in (marks, hashes, gaps))],
                                             ["doc_id", "marks", "hashes", "gaps"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(rows, f"doc_id {kind}, marks binary, hashes binary, gaps binary")


def repeated_hashes(texts: DataFrame) -> tuple[DataFrame, int]:
    """``(short, count)`` of the hashes that occur more than once, by their last bits, and a mask of these bits.

    Hashes are dealt out by some bits, so that only the 32 bits below need be shuffled. The more hashes there
    are, the more bits count, so different hashes seldom meet.
    """
    total = texts.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    bits = min(31, (total // 8 // COUNTED_TOGETHER).bit_length())

    def counted(short: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        if counts is None:
            short.sort()
        else:
            order = np.argsort(short)
            short, counts = short[order], counts[order]
        new = np.flatnonzero(np.concatenate((np.ones(min(1, len(short)), bool), short[1:] != short[:-1])))
        return short[new], np.diff(new, append=len(short)) if counts is None else np.add.reduceat(counts, new) if len(new) else counts

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short, counts = counted(unpacked(batch.column(0), np.uint64)[0] & np.uint64((1 << 32 + bits) - 1))
            edges = np.searchsorted(short, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(32))
            once, often, often_counts = [], [], []
            for part, count in zip(np.split(short.astype(np.uint32), edges), np.split(counts, edges)):
                once.append(part[count == 1].tobytes())
                often.append(part[count > 1].tobytes())
                often_counts.append(count[count > 1].astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(range(1 << bits), pa.int64()), *(pa.array(c, pa.binary()) for c in (once, often, often_counts))],
                                             ["deal", "once", "often", "counts"])

    def repeated(table: pa.Table) -> pa.Table:
        once, often, counts = (unpacked(table.column(c).combine_chunks(), np.uint32)[0] for c in ("once", "often", "counts"))
        short, counts = counted(np.concatenate((once, often)), np.concatenate((np.ones(len(once), np.int64), counts)))
        short, counts = short[counts > 1].astype(np.int64), counts[counts > 1]
        return pa.table({"short": short + (table.column("deal")[0].as_py() << 32), "count": counts})

    parts = texts.select("hashes").mapInArrow(dealt, "deal long, once binary, often binary, counts binary")
    return parts.groupBy("deal").applyInArrow(repeated, "short long, count long"), (1 << 32 + bits) - 1


def repeated_seeds(texts: DataFrame, repeated: DataFrame, min_words: int) -> DataFrame:
    """``(hash, doc_id, at, room)`` of the seeds whose hash is in ``repeated``, and of a few others.

    ``room`` is 0 for minimizers, and for runs the words from there to the end of the text, ``min_words`` at most.
    """
    slots = texts.sparkSession.sparkContext.broadcast(slot_table(repeated, "short"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, sizes = unpacked(batch.column(1), np.uint64)
            gaps, minimizers = unpacked(batch.column(2), np.uint8)
            held = np.flatnonzero(in_slots(slots.value, hashes))
            row, place = (c[held] for c in rows_of(sizes))
            is_run = place >= minimizers[row]
            # Runs start at the first minimizers.
            at = minimizer_places(gaps, minimizers)[(np.cumsum(minimizers) - minimizers)[row] + place - np.where(is_run, minimizers[row], 0)]
            room = np.where(is_run, np.minimum(batch.column(3).to_numpy()[row] - at, min_words), 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[held].view(np.int64)), batch.column(0).take(pa.array(row)), pa.array(at.astype(np.int32)), pa.array(room.astype(np.int32))],
                ["hash", "doc_id", "at", "room"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "hashes", "gaps", F.expr("octet_length(marks) div 2").cast("int")).mapInArrow(
        rows, f"hash long, doc_id {kind}, at int, room int")


def place_keys(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mixed(ids.view(np.uint64) + at.astype(np.uint64) * _FACTORS[1])


def texts_at(batches: Iterator[pa.RecordBatch], slots: np.ndarray, by_place: bool) -> Iterator[pa.RecordBatch]:
    """Slices of the batches, by place only of the texts that have places in ``slots``; the second column has their ids' hashes."""
    for batch in slices(batches):
        if by_place:
            ids = batch.column(1).to_numpy()
            batch = batch.filter(pa.array(in_slots(slots, place_keys(ids, np.full(len(ids), WHOLE)))))
        if batch.num_rows:
            yield batch


def windows_at(texts: DataFrame, min_words: int, slots: np.ndarray, by_place: bool) -> DataFrame:
    """``(hash, doc_id, at)`` of the stretches of ``min_words`` words whose place, or else hash, is in ``slots``."""
    slots = texts.sparkSession.sparkContext.broadcast(slots)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_at(batches, slots.value, by_place):
            words, sizes = unpacked(batch.column(2), np.uint16)
            row, place = rows_of(sizes)
            at = np.flatnonzero(place + min_words <= sizes[row])
            if by_place:
                at = at[in_slots(slots.value, place_keys(batch.column(1).to_numpy()[row[at]], place[at]))]
            found, at = runs(words.astype(np.uint64), at, min_words)
            if not by_place:
                held = in_slots(slots.value, found)
                found, at = found[held], at[held]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), batch.column(0).take(pa.array(row[at])), pa.array(place[at].astype(np.int32))], ["hash", "doc_id", "at"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", F.xxhash64("doc_id"), "marks").mapInArrow(rows, f"hash long, doc_id {kind}, at int")


def pairs_at(texts: DataFrame, slots: np.ndarray, by_place: bool) -> DataFrame:
    """``(hash, doc_id, at, next, seed, next_seed)`` of two minimizers near each other whose places, or else hashes, are in ``slots``."""
    slots = texts.sparkSession.sparkContext.broadcast(slots)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_at(batches, slots.value, by_place):
            hashes, sizes = unpacked(batch.column(2), np.uint64)
            gaps, minimizers = unpacked(batch.column(3), np.uint8)
            at = minimizer_places(gaps, minimizers)
            row, place = rows_of(minimizers)
            hashes = hashes[(np.cumsum(sizes) - sizes)[row] + place]
            held = np.flatnonzero(in_slots(slots.value, place_keys(batch.column(1).to_numpy()[row], at) if by_place else hashes))
            one, two = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for step in range(1, min(PAIRED, len(held) - 1) + 1):
                near = (held[step:] - held[:-step] <= PAIRED) & (row[held[step:]] == row[held[:-step]])
                one.append(held[:-step][near])
                two.append(held[step:][near])
            one, two = np.concatenate(one), np.concatenate(two)
            pair = mixed(hashes[one] + hashes[two] * _FACTORS[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair.view(np.int64)), batch.column(0).take(pa.array(row[one])), pa.array(at[one].astype(np.int32)), pa.array(at[two].astype(np.int32)),
                 pa.array(hashes[one].view(np.int64)), pa.array(hashes[two].view(np.int64))], ["hash", "doc_id", "at", "next", "seed", "next_seed"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", F.xxhash64("doc_id"), "hashes", "gaps").mapInArrow(
        rows, f"hash long, doc_id {kind}, at int, next int, seed long, next_seed long")


def unsettled_places(near: DataFrame, found: DataFrame, words: int, kind: int) -> DataFrame:
    """``hash`` of the ``place_keys`` in the ranges of a kind from where ``words`` words are in no passage found."""
    spans = found.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    repeated = near.where("source_id IS NULL").select("doc_id", "chain").join(spans, "doc_id", "left")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.zeros(0, np.uint64)]
            ids = batch.column(0).to_numpy()
            for i, (ranges, starts, ends) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                is_open = np.zeros(max(ranges[1::3]), bool)
                for low, high, of_kind in zip(ranges[::3], ranges[1::3], ranges[2::3]):
                    if of_kind == kind:
                        is_open[low:high] = True
                for start, end in zip(starts or (), ends or ()):
                    is_open[start:max(start, end - words + 1)] = False
                places = np.flatnonzero(is_open)
                if len(places):
                    keys.append(place_keys(ids[i:i + 1], np.append(places, WHOLE)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64))], ["hash"])

    return repeated.select(F.xxhash64("doc_id"), "chain", "starts", "ends").mapInArrow(rows, "hash long")


def first_places(find: Callable[[np.ndarray, bool], DataFrame], unsettled: DataFrame, *seeds: str) -> DataFrame:
    """Links from what ``find`` finds at ``unsettled`` places to the first place of the same hash."""
    # The filters have a fixed size, so the texts need not be shuffled to find the few places that matter.
    wanted = saved(find(slot_table(unsettled), True))
    hashes = wanted.select(F.explode(F.array(*(seeds or ("hash",)))).alias("hash"))
    first = find(slot_table(hashes), False)
    first = first.groupBy("hash").agg(F.min(F.struct(*[c for c in first.columns if c not in ("hash", *seeds)])).alias("first"))
    return wanted.join(first, "hash").where("first.doc_id != doc_id OR first.at != at")


class BestBefore:
    """A Fenwick tree: the greatest value, with its owner, at places up to a given one."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def put(self, place: int, value: float, owner: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (value, owner))
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found, place = self.best[0], place + 1
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def joined(owner: np.ndarray, at: np.ndarray, other: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches ``(start, end, shift, linked words, links)`` of an owner's links that lie ``at - other`` apart alike, and their owners."""
    shift = at - other
    order = np.lexsort((at, shift, owner))
    owner, at, shift, end = owner[order], at[order], shift[order], (at + length)[order]
    other_line = (owner[1:] != owner[:-1]) | (shift[1:] != shift[:-1])
    # Runs reach beyond the links after them, so an end is the greatest so far; a line's number keeps its ends apart.
    line = np.concatenate(([0], np.cumsum(other_line))) << 32
    reach = np.maximum.accumulate(end + line) - line
    new = np.flatnonzero(np.concatenate(([True], other_line | (at[1:] > reach[:-1] + UNBROKEN))))
    last = np.concatenate((new[1:], [len(at)])) - 1
    before = np.concatenate(([0], reach[:-1]))
    before[new] = at[new]
    linked = np.add.reduceat(np.maximum(0, end - np.maximum(at, before)), new)
    return np.stack((at[new], reach[last], shift[new], linked, last - new + 1), axis=1), owner[new]


def chains(parts: np.ndarray, run_words: int) -> list[np.ndarray]:
    """The stretches of ``joined`` in chains that go on in both texts, each stretch in one of them at most.

    Chains of a single link of less than ``run_words`` words are left out.
    """
    parts = parts[np.lexsort((parts[:, 2], parts[:, 0]))] if len(parts) > 1 else parts
    counts = ((parts[:, 4] > 1) | (parts[:, 3] >= run_words)).tolist()
    if len(parts) == 1:
        return [parts] if counts[0] else []
    # Where words were added or left out, k-mers on both sides may overlap a little.
    ends = np.maximum(parts[:, 0] + 1, parts[:, 1] - KMER + 1)
    other_ends = np.sort(ends - parts[:, 2])
    waiting = sorted(zip(ends.tolist(), np.searchsorted(other_ends, ends - parts[:, 2]).tolist(), range(len(parts))), reverse=True)
    reachable = np.searchsorted(other_ends, parts[:, 0] - parts[:, 2], side="right").tolist()
    tree, scores, before = BestBefore(len(parts)), [], []
    for i, (start, _, shift, linked, _) in enumerate(parts.tolist()):
        while waiting and waiting[-1][0] <= start:
            # The cost of a gap is that of where it ends less that of where it starts, so the tree can hold the latter.
            end, place, owner = waiting.pop()
            tree.put(place, scores[owner] + GAP_COST * (2 * end - int(parts[owner, 2])), owner)
        best, owner = tree.up_to(reachable[i] - 1)
        gain = best - GAP_COST * (2 * start - shift)
        scores.append(linked + max(0.0, gain))
        before.append(owner if gain > 0 else -1)
    used, found = set(), []
    starts, ends = parts[:, 0].tolist(), parts[:, 1].tolist()
    for i in sorted(range(len(parts)), key=lambda i: -scores[i]):
        pieces, after = [], None
        while i >= 0 and i not in used:
            used.add(i)
            if after is None or starts[after] > ends[i] + NEAR:
                pieces.append([])
            pieces[-1].append(i)
            after, i = i, before[i]
        found += [parts[piece[::-1]] for piece in pieces[::-1] if len(piece) > 1 or counts[piece[0]]]
    return found


def compared(a: np.ndarray, b: np.ndarray, chain: np.ndarray, min_words: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages along a chain: start and end in both texts, and the share of words that agree."""

    def equal(start: int, end: int, shift: int) -> np.ndarray:
        out = np.zeros(end - start, bool)
        low, high = max(start, shift), min(end, len(b) + shift)
        if low < high:
            out[low - start:high - start] = a[low:high] == b[low - shift:high - shift]
        return out

    shifts, left_out = np.empty(len(a), np.int64), np.zeros(len(a), np.int64)
    at, shift = 0, int(chain[0, 2])
    for (_, end, old, *_), (start, _, new, *_) in zip(chain.tolist(), chain[1:].tolist()):
        end = max(at, min(end, len(a)))
        start = max(start, end)
        # Words between two stretches go with the first up to where most of them agree, then with the second.
        first, second = (np.concatenate(([0], np.cumsum(equal(end, start, s)))) for s in (old, new))
        cut = end + int(np.argmax(first + second[-1] - second))
        shifts[at:cut] = old
        if cut < len(a):
            left_out[cut] += max(0, old - new)
        at, shift = cut, new
    shifts[at:] = shift
    place = np.arange(len(a)) - shifts
    inside = (place >= 0) & (place < len(b))
    agree = inside & (a == b[np.where(inside, place, 0)])
    changes = ~agree + left_out

    found, waiting = [], [(0, len(a))]
    while waiting:
        low, high = waiting.pop()
        if high - low < min_words:
            continue
        for cost in (CHANGE_COST, similarity / (1 - similarity) if similarity < 1 else len(a)):
            sums = np.concatenate(([0], np.cumsum(agree[low:high] - cost * changes[low:high])))
            end = int(np.argmax(sums - np.minimum.accumulate(sums)))
            start = end - int(np.argmin(sums[end::-1]))
            start, end = low + start, low + end
            share = 1 - (changes[start:end].sum() - left_out[start]) / (end - start) if end > start else 0.0
            if share >= similarity:
                break
        if end - start < min_words:
            continue
        if share >= similarity:
            found.append((start, end, int(place[start]), int(place[end - 1]) + 1, float(share)))
        waiting += [(low, start), (end, high)]
    return found


def by_source(links: DataFrame, *columns: str) -> DataFrame:
    return links.groupBy("doc_id").agg(*[F.collect_list(c).alias(c) for c in ("source_id", "at", "other", *columns)])


def near_rows(batch: pa.RecordBatch, found: list[tuple[int, object, np.ndarray]]) -> pa.RecordBatch:
    """A row for each ``(row, source, chain)``, with the parts of both texts to compare."""
    chains = [chain for *_, chain in found]
    starts = [max(0, int(c[0, 0]) - MARGIN) for c in chains]
    others = [max(0, int((c[:, 0] - c[:, 2]).min()) - MARGIN) for c in chains]
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array([row for row, *_ in found], pa.int32())), pa.array([source for _, source, _ in found], batch.schema.field(0).type),
         pa.array(starts, pa.int32()), pa.array([int(c[:, 1].max()) + MARGIN - s for c, s in zip(chains, starts)], pa.int32()),
         pa.array(others, pa.int32()), pa.array([int((c[:, 1] - c[:, 2]).max()) + MARGIN - s for c, s in zip(chains, others)], pa.int32()),
         pa.array([c[:, :3].ravel() for c in chains], pa.list_(pa.int64()))],
        ["doc_id", "source_id", "start", "length", "source_start", "source_length", "chain"])


def near_schema(links: DataFrame) -> str:
    kind = links.schema["doc_id"].dataType.simpleString()
    return f"doc_id {kind}, source_id {kind}, start int, length int, source_start int, source_length int, chain array<long>"


def linked_stretches(batch: pa.RecordBatch, length: np.ndarray | int, run_words: int) -> Iterator[tuple[int, object, np.ndarray]]:
    """Each document's row and source with the stretches of its links, unless it has a single one of less than ``run_words`` words.

    Where none is near another, each comes by itself.
    """
    ids = batch.column(1).flatten().dictionary_encode()
    row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(1).offsets.to_numpy()))
    at, other = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
    length = np.broadcast_to(length, len(at))
    _, owner, links = np.unique(row * len(ids.dictionary) + ids.indices.to_numpy(), return_inverse=True, return_counts=True)
    owners = np.zeros((len(links), 2), np.int64)
    owners[owner] = np.stack((row, ids.indices.to_numpy()), axis=1)
    held = (links[owner] > 1) | (length >= run_words)
    if not held.any():
        return
    parts, owner = joined(owner[held], at[held], other[held], length[held])
    order = np.lexsort((parts[:, 2], parts[:, 0], owner))
    parts, owner = parts[order], owner[order]
    reach = np.maximum.accumulate(parts[:, 1] + (owner << 32)) - (owner << 32)
    is_near = np.zeros(len(links), bool)
    is_near[owner[1:][(owner[1:] == owner[:-1]) & (parts[1:, 0] <= reach[:-1] + NEAR)]] = True
    # A stretch by itself counts if it has several links or a long one.
    held = is_near[owner] | (parts[:, 4] > 1) | (parts[:, 3] >= run_words)
    parts, owner = parts[held], owner[held]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(owner)), bool), (owner[1:] != owner[:-1]) | ~is_near[owner[1:]])))
    sources = ids.dictionary.to_pylist()
    for start, end, (one, source) in zip(new.tolist(), [*new[1:].tolist(), len(parts)], owners[owner[new]].tolist()):
        yield one, sources[source], parts[start:end]


def chained(links: DataFrame, min_words: int, run_words: int) -> DataFrame:
    """Chains of links to compare, and for each document, without a source, the places to search again outside the passages found.

    The latter are triples of a first place, the place after the last and ``RUN``, if ``min_words`` words with a
    linked run start there, or ``ALONE`` for other linked minimizers.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, all_chains = [], [[] for _ in range(batch.num_rows)]
            for row, source, parts in linked_stretches(batch, np.where(batch.column(4).flatten().to_numpy() > 0, run_words, KMER), run_words):
                all_chains[row] += [(-int(chain[:, 3].sum()), source, chain) for chain in chains(parts, run_words)]
            for row in range(batch.num_rows):
                at, room = (batch.column(c)[row].values.to_numpy().astype(np.int64) for c in (2, 4))
                covered = np.zeros(int(at.max()) + max(run_words, KMER), bool)
                for _, source, chain in sorted(all_chains[row], key=lambda c: c[:2]):
                    start, end = int(chain[0, 0]), int(chain[:, 1].max())
                    if not covered[start:end].all():
                        covered[start:end] = True
                        found.append((row, source, chain))
                last = (at + np.minimum(room - min_words, 0))[room > 0]
                first = np.maximum(at[room > 0] - max(0, min_words - run_words), 0)
                size = int(at.max()) + 2
                has_run = np.cumsum(np.bincount(first[first <= last], minlength=size) - np.bincount(last[first <= last] + 1, minlength=size)) > 0
                edges = np.flatnonzero(np.diff(has_run, prepend=False))
                is_alone = np.zeros(size, bool)
                is_alone[at[room == 0]] = True
                alone = np.flatnonzero(is_alone & ~has_run)
                found.append((row, None, np.concatenate((np.stack((edges[::2], edges[1::2], np.full(len(edges) // 2, RUN)), axis=1),
                                                         np.stack((alone, alone + 1, np.full(len(alone), ALONE)), axis=1)))))
            yield near_rows(batch, [row for row in found if len(row[2])])

    return by_source(links, "room").mapInArrow(rows, near_schema(links))


def stretches(links: DataFrame, min_words: int) -> DataFrame:
    """Stretches of equal words to compare beyond their ends, each by itself, from links of ``min_words`` words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield near_rows(batch, [(row, source, parts[i:i + 1]) for row, source, parts in linked_stretches(batch, min_words, min_words) for i in range(len(parts))])

    return by_source(links).mapInArrow(rows, near_schema(links))


def passages(near: DataFrame, texts: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The passages along chains, by comparing the words of both texts."""
    # Both joins rename the id, so that Spark shuffles the texts once for both.
    one, other = (texts.select(F.col("doc_id").alias(name), "marks") for name in ("one", "other"))
    near = near.join(one, F.col("doc_id") == F.col("one")).withColumn("words", F.expr("substring(marks, 2 * start + 1, 2 * length)")).drop("marks", "length")
    near = near.join(other, F.col("source_id") == F.col("other")).select(
        "doc_id", "source_id", "start", "source_start", "chain", "words", F.expr("substring(marks, 2 * source_start + 1, 2 * source_length)").alias("source_words"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for one, source, start, source_start, chain, words, source_words in zip(*(c.to_pylist() for c in batch.columns)):
                chain = np.array(chain, np.int64).reshape(-1, 3) - (start, start, start - source_start)
                for a, b, c, d, share in compared(np.frombuffer(words, np.uint16), np.frombuffer(source_words, np.uint16), chain, min_words, similarity):
                    if one != source or start + a > source_start + c:
                        found.append((one, start + a, start + b, source, source_start + c, source_start + d, share))
            ids = batch.schema.field(0).type
            types = [ids, pa.int32(), pa.int32(), ids, pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)],
                ["doc_id", "start", "end", "source_id", "source_start", "source_end", "similarity"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return near.mapInArrow(rows, f"doc_id {kind}, start int, end int, source_id {kind}, source_start int, source_end int, similarity double")


def shared_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, start, end, source_id, source_start, source_end, similarity)``, in words, ends exclusive.

    A row for each passage of at least ``min_words`` words that a document shares with an earlier one, by
    id, or with an earlier place of its own. A copied document is one such passage. Of passages within
    each other the longest has a row, and of equal ones that with the first source.

    Equal words are always found if ``min_words`` is at least 12. Changed passages are found by seeds that
    both texts share, and may be missed where earlier documents hold each pair of them. Texts shorter than a k-mer, NULL and empty ones among them,
    share nothing; nor do rows with a NULL id or equal rows that repeat an id. Other columns are not read.
    """
    run_words = max(KMER, min_words - WINDOW + 1)
    texts = saved(hashed(docs.where(F.col(doc_id).isNotNull()), doc_id, text, run_words))
    repeated, short_bits = repeated_hashes(texts)
    repeated = saved(repeated)

    # At most one seed in PLACES_TOGETHER is here, so that the join seldom has to shuffle.
    crowded = saved(repeated.where(F.col("count") > PLACES_TOGETHER).select("short", F.ceil(F.col("count") / PLACES_TOGETHER).alias("parts")))
    first = repeated_seeds(texts, crowded, min_words).groupBy("hash").agg(
        F.min(F.struct(F.col("doc_id").alias("source_id"), F.col("at").alias("other"))).alias("first"))
    crowded = saved(first.withColumn("short", F.col("hash").bitwiseAND(short_bits)).join(crowded, "short").drop("short"))
    seeds = repeated_seeds(texts, repeated, min_words).join(crowded, "hash", "left").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))))
    places = Window.partitionBy("hash", "part").orderBy("doc_id", "at")

    def place(pick: Callable[[str], Column]) -> Column:  # of plain columns, so that no structs are shuffled
        return F.struct(pick("doc_id").over(places).alias("source_id"), pick("at").over(places).alias("other"))

    sources = F.array_distinct(F.array(F.coalesce("first", place(F.first)), place(F.lag)))
    links = (seeds.select("doc_id", "at", "room", sources.alias("sources")).select("doc_id", "at", "room", F.inline("sources"))
             .where("source_id IS NOT NULL AND (source_id != doc_id OR other != at)"))
    near = saved(chained(links, min_words, run_words))
    found = saved(passages(near.where("source_id IS NOT NULL"), texts, min_words, similarity))

    equal = first_places(lambda slots, by_place: windows_at(texts, min_words, slots, by_place), unsettled_places(near, found, min_words, RUN))
    equal = equal.select("doc_id", "at", F.col("first.doc_id").alias("source_id"), F.col("first.at").alias("other"))
    pairs = first_places(lambda slots, by_place: pairs_at(texts, slots, by_place), unsettled_places(near, found, KMER, ALONE), "seed", "next_seed")
    pairs = pairs.select("doc_id", F.col("first.doc_id").alias("source_id"), F.lit(0).alias("room"), F.expr(
        "inline(array(struct(at, first.at AS other), struct(next AS at, first.next AS other)))")).distinct()
    near = saved(stretches(equal, min_words).union(chained(pairs, min_words, run_words).where("source_id IS NOT NULL")))
    found = found.union(passages(near, texts, min_words, similarity))
    earlier = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "source_id", "source_start").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("reached", F.max("end").over(earlier)).where("reached IS NULL OR reached < end").drop("reached")
