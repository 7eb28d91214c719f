"""Collocations against plain counting in Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from gridfare.llm import collocations as module
from gridfare.llm.collocations import collocations


def plain(rows, min_count, top):
    """The same by counting every phrase in a dictionary."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("share,chunk", [(0.5, 1 << 20), (1.0, 40), (0.0, 300)])
def test_equals_plain_counting(spark, monkeypatch, share, chunk):
    """Whatever the sample proposes, also nothing, the result is the same."""
    draw = random.Random(7)
    words = ["the", "The", "new", "york", "Ça", "ça", "x", "of", "state", "1,5", " ", "end.", "a\tb", "up", "to"]
    fixed = ["New York state of mind", "once upon a time", "a a a a a", "time; time"]
    rows = []
    for i in range(300):
        text = " ".join(draw.choice(fixed) if draw.random() < 0.2 else draw.choice(words) for _ in range(draw.randrange(40)))
        rows.append((draw.choice(["en", "de", None, "und", ""]), draw.choice([text, text, text, None, "", "one\r\nline " + text])))
    rows += rows[:40]
    monkeypatch.setattr(module, "CHUNK_WORDS", chunk)
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, count int, phrase string").repartition(3)
    got = sorted(map(tuple, collocations(df, min_count=6, top=40, share=share).collect()))
    assert got == plain(rows, 6, 40) and len({r[0] for r in got}) == 4


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0


def test_long_text_is_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(module, "CHUNK_BYTES", 5)
    text = b"one two" + module.BREAK + b"three four five" + module.BREAK + module.BREAK + b"six"
    parts = list(module._stretches(text))
    assert len(parts) > 1 and b"".join(parts) == text and all(p.startswith(module.BREAK) for p in parts[1:])


def test_shared_slots_hide_no_phrase():
    """Three equal words seem proposed although two are not, as another phrase has their slot."""
    words, ids = np.array([5, 1 << 40 | 77], np.uint64), np.array([0, 1, 1, 1, 1, 0])
    one, two, three, four = (int(hashes[-1]) for _, hashes, *_ in module._phrases(words, ids, 4, [None]))

    def table(*hashes):
        slots = np.zeros(module.SLOT_BYTES // 8, np.uint64)
        for slot in (h % (1 << module.SLOT_BITS) for h in hashes):
            slots[slot >> 6] |= np.uint64(1 << (slot & 63))
        return slots

    passes = module._phrases(words, ids, 4, [table(one, two, three, four), table(one, three)])
    assert [bool(known[-1]) for _, _, _, _, known, _ in passes] == [True, True, False, False]
