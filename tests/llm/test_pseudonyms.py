"""Pseudonyms: permutations, formats, and the way back. All personal data here is made up."""

import pytest

from gridfare.llm.pseudonyms import check_digit, permute, pseudonym, pseudonymise

KEY = b"a key for tests only"
VALUES = [("card", "4111 1111 1111 1111"), ("card", "4111111111111111"), ("phone", "+1 (499) 555-6503"), ("phone", "+14995556503"),
          ("address", "8.196.197.208"), ("date", "2024-02-29"), ("date", "29.02.2024"), ("date", "29/02/2024"),
          ("email", "Ann.19@mail5.example.com")]


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1_000])
def test_permutation(size):
    moved = [permute(i, size, KEY, "t") for i in range(size)]
    assert sorted(moved) == list(range(size))
    assert [permute(i, size, KEY, "t", back=True) for i in moved] == list(range(size))


def test_formats_and_way_back():
    for kind, value in VALUES:
        new = pseudonym(kind, value, KEY)
        assert new != value and (len(new) == len(value) or kind == "address") and pseudonym(kind, new, KEY, back=True) == value
    plain = lambda kind, value: "".join(c for c in pseudonym(kind, value, KEY) if c.isdigit())
    assert plain(*VALUES[0]) == plain(*VALUES[1]) and plain(*VALUES[2]) == plain(*VALUES[3])
    assert check_digit(plain(*VALUES[0])[:-1]) == plain(*VALUES[0])[-1]
    for kind, value in [("card", "4111111111111112"), ("address", "1.2.3.256"), ("date", "2023-02-29")]:
        assert pseudonym(kind, value, KEY) == value


def test_documents(spark):
    text = "é: " + ", ".join(v for _, v in VALUES) + "; order 4111111111111112, version 2.0.1"
    docs = [(1, text), (2, text), (2, text), (3, None), (4, ""), (None, "x" * 500_000 + " 8.196.197.208"), (5, "no numbers")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n_card")
    rows = pseudonymise(df, KEY).collect()
    by = {r.doc_id: r for r in rows}
    assert len(rows) == len(docs) and by[1].text == by[2].text and by[3].text is None and by[5].text == "no numbers"
    assert by[1][2:] == (1, 2, 1, 3, 2) and not any(v in by[1].text for _, v in VALUES)
    assert by[1].text.endswith("; order 4111111111111112, version 2.0.1") and by[None].n_address == 1
    assert pseudonymise(df.limit(0), KEY).count() == 0
    with pytest.raises(ValueError):
        pseudonymise(df, b"short")
