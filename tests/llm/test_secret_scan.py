"""Secret scans against searching every text with every pattern. All secrets here are made up."""

import re

import pytest

from gridfare.llm.secret_scan import BASE_RULES, MORE_RULES, find_secrets, listing, trigram_query

RULES = BASE_RULES + MORE_RULES


def plain(text):
    found = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.min_chars:
                found.append((m.start(), order, m.end(), rule.kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert trigram_query("[0-9a-f]{32,}") == [frozenset()]
    assert trigram_query("(secret|api_?key)=") == [{"sec", "ecr", "cre", "ret"}, {"api", "key"}]
    assert trigram_query("(?:abcd)?x") == [frozenset()]


def test_made_up_secrets(spark):
    texts = ["", None, "no secret", "PassWord = 'abcdefgh1' é token: short api-key=x", "é" * 50 + "AKIA" + "Z9" * 8 + " AKIA12",
             "password=token:abcdefghijk secret=secret=abcdefgh", "0123456789abcdef" * 3 + "X" + "f" * 32, "ghp_" + "a1B2" * 9,
             "-----BEGIN RSA PRIVATE KEY-----", "xoxb-123456789012", ("token=" + "a" * 9 + " ") * 3_000, "API_KEY:" + "/" * 9,
             "eyJhbGciOiJI.eyJzdWIiOiIx.abcdefghij", "apikey=\"deadbeefdeadbeefdeadbeefdeadbeef\""]
    docs = list(enumerate(texts)) + [(3, "token=repeated-id"), (3, "token=repeated-id"), (None, "token=without-id")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS version", "2 AS kinds", "3 AS `order`")
    got = sorted(tuple(map(str, r)) for r in find_secrets(df).select("doc_id", listing("spans")).collect())
    assert got == sorted((str(i), plain(t)) for i, t in docs)
    assert find_secrets(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    df = spark.read.parquet(str(data_root / folder / "documents.parquet"))
    got = {tuple(r) for r in find_secrets(df).select("doc_id", listing("spans")).collect()}
    assert got == {(r.doc_id, plain(r.text)) for r in df.collect()}
