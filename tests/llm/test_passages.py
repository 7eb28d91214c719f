"""Shared passages planted in random text, with and without changes."""

import random
from collections import Counter

import numpy as np

from gridfare.llm import passages as search
from gridfare.llm.passages import shared_passages


def test_planted_passages(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(3_000)]
    text = lambda n: draw.choices(words, k=n)
    passages = [text(n) for n in (51, 60, 90, 200)]
    docs, holders = [], {i: [] for i in range(len(passages))}
    for i in range(120):
        body = text(draw.choice((10, 300)))
        if i % 3 == 0:
            which = draw.randrange(len(passages))
            passage = list(passages[which])
            if i % 2 and len(passage) > 60:
                passage[30] = "changed"
                passage[45:46] = ["two", "words"]
                del passage[62]
            at = draw.randrange(len(body))
            body[at:at] = passage
            holders[which].append((i, at, at + len(passage)))
        docs.append((i, body))
    copy = text(400)
    docs += [(1000 + i, copy) for i in range(4)] + [(2000, text(30) * 8), (2001, text(3))]
    docs.append((2002, docs[-2][1]))
    rows = [(i, " ".join(body)) for i, body in docs] + [(3000, None), (3001, ""), (None, " ".join(copy))]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS hash", "2 AS at")
    got = {r.doc_id: r for r in shared_passages(df).collect()}
    want = {i: held[0] for held in holders.values() for i, *_ in held[1:]}
    assert set(got) == set(want) | {1001, 1002, 1003, 2000, 2002}
    for held in holders.values():  # the source may be any earlier holder with the same changes
        for i, start, end in held[1:]:
            r = got[i]
            assert r.source_id in {j for j, *_ in held if j < i} and r.similarity > 0.8
            assert start - 8 <= r.start < r.end <= end + 8 and r.end - r.start >= 50
    assert (got[1002].source_id, got[1002].start, got[1002].end, got[1002].similarity) == (1000, 0, 400, 1.0)
    assert (got[2002].source_id, got[2002].end) == (2000, 240)
    assert shared_passages(df.limit(0)).count() == 0


def test_changed_words(spark):
    """Passages with up to 15 % of their words changed at random places are found."""
    draw = random.Random(5)
    text = lambda n: [f"w{draw.randrange(100_000)}" for _ in range(n)]
    docs, want = [], {}
    for i in range(240):
        size, share = (60, 200)[i % 2], (0.05, 0.1, 0.15)[i % 3]
        passage = text(size)
        copy = list(passage)
        for at in draw.sample(range(size), round(share * size)):
            copy[at] = "changed"
        docs += [(i, " ".join(text(40) + passage + text(40))), (1000 + i, " ".join(text(70) + copy + text(20)))]
        want.setdefault((size, share), set()).add((1000 + i, i))
    got = {(r.doc_id, r.source_id) for r in shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got <= set().union(*want.values())
    found = {kind: len(pairs & got) / len(pairs) for kind, pairs in want.items()}
    assert all(found[size, share] >= (0.95 if share < 0.15 else 0.9) for size, share in found), found


def test_pieces_in_earlier_documents(spark):
    """A passage is found in two documents although earlier ones hold all its pieces."""
    draw = random.Random(6)
    text = lambda n: [f"w{draw.randrange(100_000)}" for _ in range(n)]
    passage = text(90)
    docs = [passage[:45], passage[45:], passage, passage]
    rows = [(i, " ".join(text(30) + words + text(30))) for i, words in enumerate(docs, 1)]
    got = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(4, 30, 120, 3, 30, 120, 1.0)]


def test_repeated_in_one_document(spark):
    """Every place of a passage but the first is found, in the first document as in later ones."""
    draw = random.Random(7)
    text = lambda n: [f"w{draw.randrange(100_000)}" for _ in range(n)]
    passage, other = text(60), text(70)
    docs = [text(20) + passage, text(10) + passage + text(30) + passage, other + text(40) + other]
    rows = [(i, " ".join(words)) for i, words in enumerate(docs, 1)]
    got = {tuple(r) for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(2, 10, 70, 1, 20, 80, 1.0), (2, 100, 160, 1, 20, 80, 1.0), (3, 110, 180, 3, 0, 70, 1.0)}


def test_halves_in_earlier_documents(spark):
    """Copies with 8 % of their words changed are found although earlier documents hold both halves."""
    draw = random.Random(8)
    text = lambda n: [f"w{draw.randrange(100_000)}" for _ in range(n)]
    docs = []
    for i in range(100):
        passage = text(98)
        changed = list(passage)
        for at in draw.sample(range(98), 8):
            changed[at] = "changed"
        for part, body in enumerate((passage[:49], passage[49:], passage, changed)):
            docs.append((1000 * part + i, " ".join(text(30) + body + text(30))))
    got = {(r.doc_id, r.source_id) for r in shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(got & {(3000 + i, 2000 + i) for i in range(100)}) >= 95


def test_equals_brute_force_on_equal_words(spark):
    """Every stretch of enough equal words that stands earlier, and hardly any other word, is in a reported passage."""
    draw = random.Random(9)
    pool = [[f"w{draw.randrange(5000)}" for _ in range(40)] for _ in range(6)]
    docs = []
    for i in range(60):
        body = []
        for _ in range(draw.randrange(4)):
            piece = draw.choice(pool)
            # A shorter piece holds none of the runs that every 20 equal words have.
            body += [f"w{draw.randrange(5000)}" for _ in range(draw.randrange(10))] + piece[:draw.choice((6, 12, 20, 23, 40))]
        docs.append((i, body))
    want, seen = set(), set()
    for i, body in docs:
        for at in range(len(body) - 19):
            window = tuple(body[at:at + 20])
            if window in seen:
                want |= {(i, j) for j in range(at, at + 20)}
            seen.add(window)
    rows = spark.createDataFrame([(i, " ".join(body)) for i, body in docs], "doc_id long, text string")
    got = {(r.doc_id, j) for r in shared_passages(rows, min_words=20, similarity=1.0).collect() for j in range(r.start, r.end)}
    assert len(want) > 200 and got == want


def test_equals_brute_force_on_pieces_of_any_length(spark, monkeypatch):
    """However many earlier documents hold pieces of a passage, all its words are found where one holds it whole."""
    draw = random.Random(10)
    pool = [[f"w{draw.randrange(5000)}" for _ in range(60)] for _ in range(3)]
    docs = []
    for i in range(150):
        body = []
        for _ in range(draw.randrange(1, 4)):
            at = draw.randrange(40)
            body += [f"w{draw.randrange(5000)}" for _ in range(draw.randrange(10))] + draw.choice(pool)[at:at + draw.randrange(13, 24)]
        docs.append((i, body))
    want, seen = set(), set()
    for i, body in docs:
        for at in range(len(body) - 19):
            window = tuple(body[at:at + 20])
            if window in seen:
                want |= {(i, j) for j in range(at, at + 20)}
            seen.add(window)
    rows = spark.createDataFrame([(i, " ".join(body)) for i, body in docs], "doc_id long, text string")
    for together in (10_000, 5):
        monkeypatch.setattr(search, "PLACES_TOGETHER", together)
        got = {(r.doc_id, j) for r in shared_passages(rows, min_words=20, similarity=1.0).collect() for j in range(r.start, r.end)}
        assert len(want) > 200 and got == want


def test_halves_in_many_documents(spark):
    """A changed copy is found although the first and the last documents before it hold only halves of the passage."""
    draw = random.Random(11)
    text = lambda n: [f"w{draw.randrange(100_000)}" for _ in range(n)]
    docs = []
    for i in range(100):
        passage = text(98)
        changed = list(passage)
        for at in draw.sample(range(98), 8):
            changed[at] = "changed"
        halves = [passage[:49], passage[49:]]
        for part, body in enumerate(halves * 2 + [passage] + halves * 3 + [changed]):
            docs.append((1000 * part + i, " ".join(text(30) + body + text(30))))
    got = {(r.doc_id, r.source_id) for r in shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(got & {(11_000 + i, 4000 + i) for i in range(100)}) >= 95


def test_hashes_counted_in_deals(spark, monkeypatch):
    """Repeated hashes are counted exactly, also where they are dealt out and one is in nearly every text."""
    monkeypatch.setattr(search, "COUNTED_TOGETHER", 100)
    draw = random.Random(12)
    pool = [draw.getrandbits(64) for _ in range(900)]
    texts = [[pool[0]] * 3 + draw.choices(pool, k=draw.randrange(12)) for _ in range(200)] + [[]]
    rows = spark.createDataFrame([(bytearray(np.array(hashes, np.uint64).tobytes()),) for hashes in texts], "hashes binary")
    repeated, mask = search.repeated_hashes(rows.repartition(3))
    want = {h & mask: n for h, n in Counter(h for hashes in texts for h in hashes).items() if n > 1}
    assert mask > 1 << 32 and {r.short: r["count"] for r in repeated.collect()} == want
    assert search.repeated_hashes(rows.limit(0))[0].count() == 0


def test_texts_shuffled_once_for_both_sides(spark):
    """Comparing words sends the texts through one shuffle, not one for each side."""
    texts = search.saved(spark.createDataFrame([(i, bytearray(200)) for i in range(40)], "doc_id long, marks binary"))
    near = search.saved(spark.createDataFrame([(3, 1, 0, 100, 0, 100, [0, 100, 0])], search.near_schema(texts)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = search.passages(near, texts, 50, 0.8)
        rows = found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [tuple(r) for r in rows] == [(3, 0, 100, 1, 0, 100, 1.0)] and "ReusedExchange" in plan
