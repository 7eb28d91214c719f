"""Source mixing: targets against a plain sharing loop, and words taken against targets."""

import re
from collections import Counter

import pytest

from gridfare.llm.mixing import mix_sources


def plain_targets(sizes, weights, most):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / total for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def check(docs, rows, weights=(5, 2, 1)):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += size(text)
    target = plain_targets(sizes, weights, 3)
    source_of = {i: s for i, _, s in docs}
    for r in rows:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert r.taken == 0 or r.taken % r["size"] == 0 and r.taken <= 3 * r["size"]
        taken[source] += r.taken
    largest = max(size(t) for _, t, _ in docs)
    assert len(rows) == len(docs)
    assert all(abs(taken[s] - target[s]) <= largest for s in sizes)


def test_made_up_sources(spark):
    names = ["b", "a", None, "퟿", "\U00010000", "A", "", "hot"]
    docs = [(i, "word " * (i % 17), names[i % 7] if i % 3 else "hot") for i in range(900)]
    docs += [(1000, None, "b"), (1001, "", "only empty"), (1002, "few words", "tiny"), (1003, "w " * 5_000, "hot")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS hash")
    rows = mix_sources(df, (5, 2, 1)).collect()
    check(docs, rows)
    again = mix_sources(df.repartition(7), (5, 2, 1)).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}


def test_no_rows_and_no_words(spark):
    df = spark.createDataFrame([(1, None, "a"), (None, " ", None)], "doc_id long, text string, source string")
    assert mix_sources(df.limit(0), (1,)).count() == 0
    assert {r.taken for r in mix_sources(df, (1,)).collect()} == {0}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_documents(spark, data_root, folder):
    df = spark.read.parquet(str(data_root / folder / "documents.parquet"))
    check([(r.doc_id, r.text, r.source) for r in df.collect()], mix_sources(df, (5, 2, 1)).collect())
