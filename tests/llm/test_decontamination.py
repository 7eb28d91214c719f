"""Benchmark decontamination on passages planted, some with changed words, in random text."""

import random

from gridfare.llm.decontamination import benchmark_overlaps, without_benchmark


def test_planted_passages(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    text = lambda n: draw.choices(words, k=n)
    items = [text(n) for n in (15, 20, 30, 60, 100)]
    docs, want = [], set()
    for i in range(200):
        body = text(draw.choice((30, 200)))
        if i % 2:
            item = draw.randrange(len(items))
            passage = list(items[item])
            if i % 4 == 3 and len(passage) > 20:
                for at in range(5, len(passage), 11):
                    passage[at] = "changed"
            at = draw.randrange(len(body))
            body[at:at] = [w.upper() + "," for w in passage]
            want.add((i, item))
        docs.append((i, " ".join(body)))
    docs += [(500, None), (501, ""), (502, "w1 w2"), (503, " ".join(items[3]) * 300), (None, " ".join(items[0]))]
    want |= {(503, 3), (None, 0)}
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS hash", "2 AS item_id")
    bench = [(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, "too short"), (0, " ".join(items[0]))]
    bench = spark.createDataFrame(bench, "item_id long, text string")
    got = benchmark_overlaps(df, bench)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and got.count() == len(want)
    kept = {r.doc_id for r in without_benchmark(df, bench).collect()}
    assert kept == {i for i, _ in docs} - {i for i, _ in want if i is not None}
    assert benchmark_overlaps(df.limit(0), bench).count() == benchmark_overlaps(df, bench.limit(0)).count() == 0


def test_short_items(spark):
    """Items of 15 to 20 words are found with 1 or 2 of them changed at any place, shorter ones whole."""
    draw = random.Random(8)
    text = lambda n: [f"w{draw.randrange(100_000)}" for _ in range(n)]
    items = [text(n) for n in (15, 18, 20, 11, 10, 7, 5)]
    docs, want = [], {}
    for i in range(210):
        item = i % len(items)
        passage = list(items[item])
        for at in draw.sample(range(len(passage)), (1, 2, 2, 0, 0, 0, 0)[item]):
            passage[at] = "changed"
        docs.append((i, " ".join(text(20) + passage + text(20))))
        want.setdefault(item, set()).add((i, item))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert got <= set().union(*want.values())
    found = {item: len(pairs & got) / len(pairs) for item, pairs in want.items()}
    assert all(found[item] == 1 for item in (0, 3, 4, 5, 6)) and min(found.values()) >= 0.9, found


def test_benchmark_items_in_documents(spark, data_root):
    """Every item that stands in a document word for word is found."""
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    bench = spark.read.parquet(str(data_root / "sf0.01" / "benchmark.parquet"))
    texts = {r.doc_id: " ".join((r.text or "").split()) for r in docs.collect()}
    items = {r.item_id: " ".join(r.text.split()) for r in bench.collect()}
    want = {(d, i) for i, item in items.items() for d, text in texts.items() if item in text}
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, bench).collect()}
    assert want and want <= got and len(got) <= 1.5 * len(want)
