"""What raw logs carry: every field of their JSON lines, with the kinds of value it holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfare.functions import jsonlines as J
from gridfare.schemas import SOURCE_PAYLOADS
from gridfare.scratch import saved
from gridfare.sources.logs import FARE_NUMBER_FIELDS, FARES_TOPIC, SINK_ROLE, SOURCE_ROLE, routed_lines

# Levels of nesting that one pass opens; the payloads have three.
LEVELS = 4
_FIELDS = "array<struct<path string, kind string>>"


def declared_fields() -> list[tuple[str, str, str]]:
    """(topic, path, kind) of every field that a topic's payload declares."""
    fields = [(topic, path.removeprefix("$."), kind) for topic, schema in SOURCE_PAYLOADS.items() for path, kind in J.declared_kinds(schema)]
    return fields + [(FARES_TOPIC, name, J.NUMBER) for name in FARE_NUMBER_FIELDS] + [(FARES_TOPIC, "window_start", J.STRING)]


def _json_kind(value: Column) -> Column:
    named = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(named.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(named))
            .when(named == "VOID", "null").otherwise(J.NUMBER))


def _one_level_down(objects: DataFrame) -> DataFrame:
    """Adds the keys of the ``open`` objects to ``found`` and opens the objects among their values."""

    def keys(holder: Column) -> Column:
        return F.transform(F.map_entries(holder["value"].cast("map<string,variant>")), lambda entry: F.struct(
            F.concat_ws(".", holder["path"], entry["key"]).alias("path"), _json_kind(entry["value"]).alias("kind"), entry["value"].alias("value")))

    inside = J.evaluated_once(objects, {"inside": F.flatten(F.transform("open", keys))})
    found = F.concat("found", F.transform("inside", lambda f: F.struct(f["path"].alias("path"), f["kind"].alias("kind"))))
    still_open = F.transform(F.filter("inside", lambda f: f["kind"] == J.OBJECT),
                             lambda f: F.struct(f["path"].alias("path"), f["value"].alias("value")))
    return inside.select("topic", "n", F.array_distinct(found).alias("found"), still_open.alias("open"))


def _line_shapes(objects: DataFrame) -> DataFrame:
    """``(topic, found, n)``: how many lines have exactly the fields ``found``.

    Lines are counted by shape as soon as they are read, so few rows are shuffled. Only what is nested
    deeper than ``LEVELS`` goes through another pass.
    """
    left, shapes = objects, None
    while True:
        for _ in range(LEVELS):
            left = _one_level_down(left)
        texts = F.transform("open", lambda o: F.struct(o["path"].alias("path"), F.to_json(o["value"]).alias("value")))
        counted = saved(left.select("topic", "found", texts.alias("open"), "n").groupBy("topic", "found", "open").agg(F.sum("n").alias("n")))
        done = counted.where(F.size("open") == 0).select("topic", "found", "n")
        shapes = done if shapes is None else shapes.unionByName(done)
        deeper = counted.where(F.size("open") > 0)
        if deeper.isEmpty():
            return shapes
        left = deeper.withColumn("open", F.transform("open", lambda o: F.struct(o["path"].alias("path"), F.parse_json(o["value"]).alias("value"))))


def log_field_profile(lines: DataFrame, routes: DataFrame) -> DataFrame:
    """``(topic, path, kind, n_lines, share, declared)`` for each field and kind of value in the routed logs.

    ``path`` joins the keys from the outermost in by dots; keys inside arrays are not looked at. ``share``
    is of the topic's lines that are one JSON object; other lines are left out. ``declared`` says that the
    topic's payload has the field with that kind, or has the field and the value is null.
    """
    text = routed_lines(lines, routes, (SOURCE_ROLE, SINK_ROLE), check=False).select("topic", J.cleaned(F.col("line")).alias("text"))
    parsed = J.evaluated_once(text.where(F.col("text").startswith("{")), {"value": J.parse_single(F.col("text"))}).where("value IS NOT NULL")
    root = F.struct(F.lit(None).cast("string").alias("path"), F.col("value"))
    shapes = _line_shapes(parsed.select("topic", F.lit(1).cast("long").alias("n"), F.array().cast(_FIELDS).alias("found"), F.array(root).alias("open")))
    totals = shapes.groupBy("topic").agg(F.sum("n").alias("lines"))
    counts = (shapes.select("topic", "n", F.inline("found")).groupBy("topic", "path", "kind").agg(F.sum("n").alias("n_lines")))
    declared = lines.sparkSession.createDataFrame(declared_fields(), "topic string, path string, declared_kind string")
    known = F.coalesce((F.col("kind") == F.col("declared_kind")) | (F.col("declared_kind").isNotNull() & (F.col("kind") == "null")), F.lit(False))
    return (counts.join(totals, "topic").join(F.broadcast(declared), ["topic", "path"], "left")
            .select("topic", "path", "kind", "n_lines", (F.col("n_lines") / F.col("lines")).alias("share"), known.alias("declared")))
