"""Line dedup against a plain count over all lines."""

from collections import defaultdict

import pytest
from pyspark.sql import Row

from gridfare.llm.lines import drop_repeated_lines

WHITE = " \t\n\x0b\x0c\r"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, min_chars, min_docs):
    key = lambda line: line.strip(WHITE).translate(SMALL)
    held = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                held[key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < min_docs or max(held[key(x)]) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def result(df, **options):
    return sorted(tuple(r) for r in drop_repeated_lines(df, **options).select("doc_id", "n_lines", "n_dropped", "text").collect())


def test_made_up_lines(spark):
    shared, other = "Shared line É of some length", "another shared line, it is long"
    docs = [(i, f"own {i}\n\t{shared.upper() if i % 2 else shared} \n{other if i < 4 else 'x'}\n") for i in range(9)]
    docs += [(20, None), (21, ""), (22, "\n\n"), (23, f"{shared}\n{shared}"), (24, "short\n" * 9), (25, shared.lower())]
    df = spark.createDataFrame([Row(doc_id=i, text=t, n_lines="clash", extra=1) for i, t in docs])
    for batches in (1, 4):
        assert result(df, min_chars=10, min_docs=4, batches=batches) == plain(docs, 10, 4)
    assert drop_repeated_lines(df).columns == ["doc_id", "extra", "text", "n_lines", "n_dropped"]


def test_repeated_ids_null_ids_and_no_rows(spark):
    line = "a line that is long enough to count"
    df = spark.createDataFrame([(1, line), (1, line), (1, f"x\n{line}"), (2, line), (None, line)], "doc_id long, text string")
    got = [tuple(r) for r in drop_repeated_lines(df, 10, 3).orderBy("doc_id", "text").select("doc_id", "text").collect()]
    assert got == [(None, ""), (1, ""), (1, ""), (1, "x"), (2, line)]
    assert drop_repeated_lines(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    df = spark.read.parquet(str(data_root / folder / "documents.parquet"))
    assert result(df) == plain([(r.doc_id, r.text) for r in df.collect()], 40, 5)
