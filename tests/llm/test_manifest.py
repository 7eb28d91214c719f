"""Merkle manifests against a plain one in Python."""

import hashlib
import random
import tempfile

from pyspark.sql import functions as F

from gridfare.llm.manifest import Manifest, folded, row_digest, verify_rows

SCHEMA = "doc_id long, lang string, text string, arrived string, tree int, digest string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings before and after it, level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, places):
            first = at // 8 * 8
            proof.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 8])))
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [at // 8 for at in places]
    return nodes[0], proofs


def test_equals_plain_tree(spark):
    draw = random.Random(3)
    sizes = {"en": 1100, "de": 65, "fr": 9, "es": 8, None: 2, "": 1}
    rows = []
    for lang, size in sizes.items():
        for i in draw.sample(range(-3000, 3000), size):
            text = draw.choice([None, "", "Straße 1", "x:y", "long " * 200, f"Text {i}"])
            rows.append((i, lang, text, text and (text.lower() if i % 3 == 0 else text), 1, "kept out"))
    rows += [(None, "en", "no id", "no id", 1, ""), (7, "fr", "same", "same", 1, ""), (7, "fr", "same", "SAME", 1, "")]
    got = verify_rows(spark.createDataFrame(rows, SCHEMA), ["doc_id", "lang", "text"], {"text": "arrived"}).collect()

    groups = {}
    for i, lang, text, arrived, *_ in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, plain_leaf(i, lang, text), plain_leaf(i, lang, arrived)))
    order = sorted(groups, key=lambda lang: (lang is not None, lang or ""))
    trees = {lang: plain_tree([leaf for _, _, leaf, _ in sorted(groups[lang])]) for lang in order}
    root, above = plain_tree([trees[lang][0] for lang in order])
    want = []
    for lang, upper in zip(order, above):
        subroot, proofs = trees[lang]
        for (known, i, leaf, arrived), proof in zip(sorted(groups[lang]), proofs):
            node = arrived
            for before, after in proof + upper:
                node = digest(before, node, after)
            want.append((i if known else None, leaf, subroot, root, tuple(proof + upper), node, node == root))
    key = lambda row: (row[1], row[4], row[5])
    assert sorted([(*r[:4], tuple(map(tuple, r[4])), *r[5:]) for r in got], key=key) == sorted(want, key=key)
    assert {r.verified for r in got} == {True, False}


def test_kept_in_a_folder(spark):
    """A stored manifest gives the same proofs later, and they lead to its root."""
    folder = tempfile.mkdtemp(dir="/tmp") + "/manifest"
    leaves = spark.range(600).select((F.col("id") % 2).cast("string").alias("tree"), "id", row_digest([F.col("id")]).alias("digest"))
    columns = ["id", "digest", "subroot", "root", "proof"]
    built, again = (m.proofs().select(columns) for m in (Manifest.build(leaves, folder), Manifest.open(spark, folder)))
    assert sorted(map(str, built.collect())) == sorted(map(str, again.collect()))
    assert again.where(folded(F.col("digest"), F.col("proof")) == F.col("root")).count() == 600


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, None, None, None, 0, "")], SCHEMA)
    row, = verify_rows(one, ["doc_id", "text"]).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == plain_leaf(1, None) and row.proof == [] and row.verified
    assert verify_rows(one.limit(0), ["doc_id", "text"]).count() == 0
