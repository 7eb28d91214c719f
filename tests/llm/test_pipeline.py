"""The corpus pipeline's stages on rows with odd ids, texts and columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string"
#: Made-up prose: every document has words of its own.
WORDS = "river stone market winter garden letter window travel music paper bridge summer doctor village morning".split()


def prose(i: int) -> str:
    return " ".join(WORDS[(i * 7 + j * j * (i + 3)) % 15] + ("" if j % 3 else str(i)) for j in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    rows = [(i, prose(i), "en", "web", 1, "x") for i in range(20)]
    rows += [(3, prose(3), "en", "web", 1, "x"), (None, prose(50), "en", "web", 1, "x"), (None, prose(51), None, None, None, None)]
    rows += [(30, None, "en", "web", None, None), (31, "", None, "books", 0, None), (32, prose(4), "en", "books", 1, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, prose(5)), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_table(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = stage(spark, docs.limit(0), folder)
    assert got.columns == docs.columns and got.count() == 0


def test_stages_keep_columns_and_rows_without_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns
        assert ids(got)[-2:] == [None, None]
        assert ids(got).count(3) in (0, 2)


def test_poor_text_of_any_script_goes(spark, tmp_path):
    words = "да глаз книга мог лик нога бок дело".split()  # made-up sentences
    text = lambda i: " ".join(words[(i * 5 + j * j + j // 3) % 8] for j in range(60))
    rows = [(i, text(i), "ru", "web", 1, "x") for i in range(40)]
    rows.append((50, "".join(c if c == " " else chr(ord(c) - 16) for c in text(3)), "ru", "web", 1, "x"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = ids(corpus_pipeline.drop_poor_text(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)))
    assert 50 not in got and len(got) > 30


def test_one_of_near_duplicates_stays(spark, folder):
    got = ids(corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder))
    assert 4 in got and 32 not in got
    assert 30 in got and 31 not in got


def test_leaks_go(spark, folder):
    got = ids(corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder))
    assert 5 not in got and {0, 1, 2, 30} <= set(got)


def test_mix_replaces_copies_and_takes_repeated_ids_alike(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.mix_sources(spark, docs, folder)
    assert got.columns == docs.columns and dict(got.dtypes)["copies"] == "int"
    assert got.where(F.trim(F.coalesce("text", F.lit(""))) == "").count() == 0
    assert got.groupBy("doc_id").agg(F.count_distinct("copies").alias("n")).where("n > 1").count() == 0
    assert got.agg(F.min("copies")).first()[0] >= 1


def test_whole_run(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    assert got and all(r.copies >= 1 for r in got)
    assert not {5, 32} & {r.doc_id for r in got}
