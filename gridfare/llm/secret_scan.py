"""Finding secrets in text with regular expressions, helped by an index of trigrams.

A pattern's literal parts imply trigrams that every match contains. An inverted index lists the
documents of each such trigram; only documents on all the lists that a pattern needs are searched
with it. A pattern that implies no trigram searches every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as regex

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``min_chars`` are dropped, but use up their text."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


#: Passwords and keys given a value, cloud access keys, and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Tokens of code hosts and chat services, signed web tokens and private key blocks.
MORE_RULES = (
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, in lower case; every match of ``pattern`` contains all of at least one set.

    An empty set means that the pattern has matches without any mandatory trigram.
    """
    return _alternatives(regex.parse(pattern))


def _alternatives(parts) -> list[frozenset[str]]:
    found, literal = [frozenset()], ""
    for op, value in [*parts, (None, None)]:
        if op is ops.LITERAL:
            literal += chr(value).lower()
            continue
        inner = [frozenset(literal[i:i + 3] for i in range(len(literal) - 2))]
        literal = ""
        found = [a | b for a in found for b in inner]
        if op is ops.BRANCH:
            inner = [x for branch in value[1] for x in _alternatives(branch)]
        elif op is ops.SUBPATTERN:
            inner = _alternatives(value[3])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0]:
            inner = _alternatives(value[2])
        else:
            continue
        found = [a | b for a in found for b in inner]
    return found


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings ``(trigram, doc_id)`` of ``docs(doc_id, text)`` for the trigrams that some pattern needs."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``(doc_id, kinds)``: the patterns whose trigram query a document meets, by intersecting postings."""
    needed = [(t, kind, i, len(grams)) for kind, sets in queries.items() for i, grams in enumerate(sets) for t in sorted(grams)]
    terms = docs.sparkSession.createDataFrame(needed, "trigram string, kind string, choice int, terms int")
    postings = trigram_index(docs, sorted({t for t, *_ in needed})).distinct()
    met = (postings.join(F.broadcast(terms), "trigram").groupBy("doc_id", "kind", "choice", "terms").count()
           .where("count = terms"))
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches in text order: what lies before each, its length, and the length of its group."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(whole))
    return F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value")), lambda m, i: F.struct(
        F.lit(order).alias("order"), i.alias("number"), F.char_length(m["gap"]).alias("gap"),
        F.char_length(m["whole"]).alias("length"), (F.char_length(m["value"]) >= rule.min_chars).alias("valid")))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every row: ``spans`` holds ``(start, order, end, kind)``, sorted.

    Positions count characters, ends exclusive; ``order`` is the rule's place in ``rules``. Matches
    of one rule do not overlap, those of different rules may. NULL and empty texts have no spans.
    Rows that repeat an id are told apart by their text. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: sets for kind, sets in queries.items() if all(sets)}
    listed = candidates(docs, indexed).withColumnRenamed("doc_id", "listed_id").hint("shuffle_hash")
    searched = docs.join(listed, F.col("doc_id").eqNullSafe(F.col("listed_id")), "left")
    found = [F.when(F.array_contains("kinds", rule.kind) if rule.kind in indexed else F.lit(True),
                    _matches(F.col("text"), rule, order)) for order, rule in enumerate(rules)]
    # A text seldom holds secrets: from here on there are only rows for matches.
    version = F.xxhash64("text").alias("version")
    rows = (searched.select("doc_id", version, F.explode(F.flatten(F.array_compact(F.array(*found)))).alias("m"))
            .select("doc_id", "version", "m.*").distinct())
    so_far = Window.partitionBy("doc_id", "version", "order").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    spans = (rows.withColumn("end", end).where("valid")
             .groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version"))
             .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("length")).alias("start"), "order", "end",
                                                       F.get(kinds, F.col("order")).alias("kind")))).alias("spans")))
    none = F.array().cast(spans.schema["spans"].dataType)
    return (docs.select("doc_id", version).join(spans, F.col("doc_id").eqNullSafe(F.col("of"))
                                                & (F.col("version") == F.col("of_version")), "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans")))


def listing(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
