"""Near duplicates against comparing all pairs of fingerprints."""

import random

import pytest
import xxhash

from gridfare.llm import simhash
from gridfare.llm.components import connected_components


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    """Least row of each value's group, by growing groups over all pairs."""
    values, group = sorted(set(values)), {}
    for start in values:
        todo = [start] if start not in group else []
        while todo:
            x = todo.pop()
            if x not in group:
                group[x] = start
                todo += [y for y in values if y not in group and (x ^ y).bit_count() <= distance]
    return group


def expected(docs):
    prints = {i: plain_fingerprint(t) for i, t in docs}
    group = plain_groups(prints.values(), 4)
    least = {}
    for i, p in sorted(prints.items()):
        least.setdefault(group[p], i)
    return {(i, f"{p:016x}", least[group[p]]) for i, p in prints.items()}


def test_made_up_texts(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    docs = []
    for i in range(40):
        text = draw.choices(words, k=120)
        docs.append((10 * i, " ".join(text)))
        for j in range(1, 5):
            text[draw.randrange(120)] = "Changed"
            docs.append((10 * i + j, "\t".join(text).upper()))
    docs += [(1001, None), (1002, ""), (1003, " \n"), (1004, "one"), (1005, "ONE "), (1006, "É two three"), (1007, "long " * 70_000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS bits", "2 AS component")
    assert {tuple(r) for r in simhash.near_duplicates(df).collect()} == expected(docs)
    kept = {r.doc_id for r in simhash.keep_first(df).collect()}
    assert kept == {c for _, _, c in expected(docs)}


def test_crowded_groups_are_linked_alike(spark, monkeypatch):
    draw = random.Random(4)
    flip = lambda x, n: x ^ sum(1 << b for b in draw.sample(range(64), n))
    centres = [draw.getrandbits(64) for _ in range(3)]
    values = {flip(c, draw.randrange(5)) for c in centres for _ in range(60)} | {draw.getrandbits(64) for _ in range(50)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    want = plain_groups(values, 4)
    for paired in (2, 1000):
        monkeypatch.setattr(simhash, "PAIRED_GROUP", paired)
        pairs = simhash.close_pairs(spark.createDataFrame(signed, "bits long"), 4)
        found = {r.node % (1 << 64): r.component for r in connected_components(pairs).collect()}
        groups = {}
        for v in values:
            groups.setdefault(found.get(v, v), set()).add(want[v])
        assert len(groups) == len(set(want.values())) and all(len(g) == 1 for g in groups.values())


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_driver_holds_no_table(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2} of some words") for i in range(20)], "doc_id long, text string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any table sent to all executors fails
    try:
        assert simhash.keep_first(docs).count() == 10
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_no_rows_and_repeated_rows(spark):
    df = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (None, "other words")], "doc_id long, text string")
    assert simhash.near_duplicates(df.limit(0)).count() == 0
    assert sorted(str(r.component_id) for r in simhash.near_duplicates(df).collect()) == ["5", "5", "None"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    df = spark.read.parquet(str(data_root / folder / "documents.parquet"))
    want = expected([(r.doc_id, r.text) for r in df.collect()])
    assert {tuple(r) for r in simhash.near_duplicates(df).collect()} == want
