"""Exact duplicates against a plain dictionary, and the tries on their own."""

import hashlib
import random

from gridfare.llm.exact_dedup import Trie, exact_duplicates, merged_parts

SCHEMA = "doc_id long, text string, row int, part string, hash long"


def lowered(text):
    return (text or "").encode().lower()


def test_equals_dictionary(spark):
    draw = random.Random(1)
    pool = [None, "", " ", "a", "ab", "abc", "ABC", "É", "é", "Straße", "STRASSE", "long " * 5000, "Long " * 5000, "long " * 4999 + "lonG "]
    pool += [f"{draw.choice(['The', 'the'])} text {draw.randrange(60)}" for _ in range(80)]
    rows = [(i, draw.choice(pool), 1, "other", 2) for i in draw.sample(range(-5000, 5000), 900)]
    rows += [(None, "abc", 1, "", 0), (None, "only without id", 1, "", 0), (None, "only without id", 1, "", 0), (9000, "twice", 1, "", 0), (9000, "Twice", 1, "", 0)]
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(i)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for trie_bytes in (1 << 20, 100):  # the second hands on subtrees all the time
        got = exact_duplicates(df, trie_bytes=trie_bytes).collect()
        want = []
        for text, ids in groups.items():
            keep = max((i for i in ids if i is not None), default=None)
            want += [(i, keep, len(ids), hashlib.sha256(text).hexdigest()) for i in ids]
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got if r.doc_id is not None) == sorted(w for w in want if w[0] is not None)
        assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
        assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert exact_duplicates(df.limit(0)).count() == 0


def test_texts_that_share_a_hash(spark):
    """Different texts of one length and hash stay apart."""
    texts = [b"one", b"two", b"one", b"six"]
    rows = [(3, 77, bytearray(text), part, part * 10, part, 2) for part, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "length long, hash long, text binary, part long, keep_id long, keep_row long, size long")
    assert sorted(map(tuple, merged_parts(df).collect())) == [(0, 20, 2, 4), (1, 10, 1, 2), (2, 20, 2, 4), (3, 30, 3, 2)]


def test_trie_keeps_every_text():
    draw = random.Random(4)
    texts = {bytes(draw.choices(b"ab", k=draw.randrange(12))) for _ in range(500)} | {b"a" * 3000, b"a" * 2999 + b"b"}
    trie = Trie()
    for text in sorted(texts, key=lambda _: draw.random()):
        assert trie.at(text).found is None
        trie.at(text).found = text
    assert trie.bytes < sum(map(len, texts))
    first = trie.largest()
    part = dict(trie.take(first))
    assert set(part) == {t for t in texts if t[:1] == bytes([first])} and all(t == found for t, found in part.items())
    assert set(dict(trie.take())) == texts - set(part) and trie.bytes == 0
