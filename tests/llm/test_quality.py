"""The quality model: proper probabilities, and held-out accuracy on labelled documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from gridfare.llm import quality


def test_probabilities_sum_to_one(spark):
    texts = [("en", "the cat sat on the mat, and the dog sat on the cat. " * 5), ("en", "a dog and a mat"), ("fr", "le chat dort")]
    counts = quality.count_ngrams(spark.createDataFrame(texts, "lang string, text string"))
    assert counts.agg({"n": "sum"}).first()[0] == sum(len(t) + 1 for _, t in texts)

    # Every letter after every context, and one that stands for all others.
    letters = sorted({c for _, t in texts for c in t}) + ["\u2603"]
    others = counts.select("lang", F.expr("left(gram, 4)").alias("context")).distinct().select(
        "lang", F.explode(F.transform(F.array(*map(F.lit, letters)), lambda c: F.concat("context", c))).alias("gram"), F.lit(0).alias("n"))
    every = quality.in_contexts(counts.select("lang", "gram", "n").unionByName(others), F.sum("n"), F.array().cast("array<int>").alias("parts"))
    weight = F.when(F.col("gram").endswith(letters[-1]), quality.CODE_POINTS - len(letters) + 1).otherwise(1)
    sums = quality.kneser_ney(every).groupBy("lang", F.expr("left(gram, 4)")).agg(F.sum(F.col("p") * weight).alias("p")).collect()
    assert {r.lang for r in sums} == {"en", "fr"} and np.allclose([r.p for r in sums], 1, atol=1e-3)


def test_odd_rows(spark):
    good = [(i, "en" if i % 3 else None, "plain words in plain sentences, again and again " * (1 + i % 4)) for i in range(60)]
    odd = [(100, "en", None), (101, "en", ""), (102, "xx", "unknown language"), (103, None, "#%$@ QZXJ 99!!" * 30), (104, "en", "a " * 100_000)]
    df = spark.createDataFrame(good + odd + [good[5]], "doc_id long, lang string, text string").selectExpr("*", "1 AS keep", "2 AS of")
    rows = quality.judge_quality(df, df.where("doc_id < 60").select("doc_id")).collect()
    keep = {r.doc_id: r.keep for r in rows}
    assert len(rows) == 66 and not keep[103] and keep[102] and all(keep[i] for i in range(60))
    assert quality.judge_quality(df.limit(0), df.select("doc_id")).count() == 0
    assert all(r.keep for r in quality.judge_quality(df, df.limit(0).select("doc_id")).collect())


def test_letters_of_any_script(spark):
    """Letters that trusted text never shows are surprising, also outside the Latin script."""
    draw = random.Random(3)
    words = ["да", "глаз", "книга", "мог", "лик", "нога", "бок", "дело"]  # made-up sentences
    text = lambda: " ".join(draw.choices(words, k=60))
    rows = [(i, "ru", text()) for i in range(80)]
    rows.append((100, "ru", "".join(c if c == " " else chr(ord(c) - 16) for c in text())))
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    judged = {r.doc_id: r for r in quality.judge_quality(df, df.where("doc_id < 80").select("doc_id")).collect()}
    assert not judged[100].keep and judged[100].perplexity > 10 * max(judged[i].perplexity for i in range(80))


def test_long_text_of_clean_ones(spark, data_root):
    """Texts joined from many documents that are kept are kept too."""
    read = lambda name: spark.read.parquet(str(data_root / "sf0.1" / f"{name}.parquet"))
    docs = read("documents").where("lang = 'en'").select("doc_id", "lang", "text")
    trusted = read("labels").where("quality = 1 AND toxic = 0").select("doc_id")
    clean = docs.join(trusted, "doc_id").where("doc_id % 4 = 0")
    joined = clean.groupBy((-1 - F.floor(F.col("doc_id") / 4) % 20).alias("doc_id"), "lang").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    judged = quality.judge_quality(docs.unionByName(joined), trusted).where("doc_id < 0").collect()
    assert len(judged) == 20 and sum(r.keep for r in judged) >= 19


def test_held_out_accuracy(spark, data_root):
    """Trained without a third of the labelled documents, the filter keeps their good ones and rejects most poor ones."""
    read = lambda name: spark.read.parquet(str(data_root / "sf0.1" / f"{name}.parquet"))
    good = read("labels").where("quality = 1 AND toxic = 0")
    judged = quality.judge_quality(read("documents"), good.where("doc_id % 3 > 0").select("doc_id"))
    rates = judged.join(read("labels").where("doc_id % 3 = 0"), "doc_id").groupBy("quality", "toxic").agg(F.avg(F.col("keep").cast("int")))
    share = {(quality, toxic): kept for quality, toxic, kept in rates.collect()}
    assert share[1, 0] > 0.96
    assert share[0, 0] < 0.35
    assert share[1, 1] < 0.6
