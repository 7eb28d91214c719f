"""Logs rebuilt from landed events, and the profile of the fields that logs carry."""

import json
import os
import tempfile
from collections import Counter

import pytest

from gridfare.plans import check_sql, topics
from gridfare.sources import profile
from tests.compare import assert_same_rows
from tests.plain_log_rules import FARE_NUMBERS, SPECS, parse_object


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_replay_order_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(topics.rebuild_replay_logs(spark, data_dir), check_sql("rebuild_replay_logs"), data_dir)


def test_written_logs_are_in_time_order(spark, sf0001):
    out = tempfile.mkdtemp(prefix="gridfare-replay-", dir="/tmp")
    topics.write_replay_logs(spark, sf0001, out)
    lines = Counter(r.topic for r in topics.rebuild_replay_logs(spark, sf0001).select("topic").collect())
    for topic, n in lines.items():
        folder = os.path.join(out, f"topic={topic}")
        times = []
        for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
            with open(os.path.join(folder, name), encoding="utf-8") as file:
                times += [json.loads(line)["timestamp"] for line in file]
        assert len(times) == n and times == sorted(times)


def _kind(value):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return names.get(type(value), "number")


def _fields(value, path=()):
    for key, inner in value.items():
        yield ".".join((*path, key)), _kind(inner)
        if isinstance(inner, dict):
            yield from _fields(inner, (*path, key))


def _plain_profile(lines, routes):
    seen, totals = Counter(), Counter()
    for line in lines:
        topic = next((r.topic for r in routes if line.file_name.startswith(f"{r.file_stem}-")), None)
        value = parse_object(line.line) if topic else None
        if value is not None:
            totals[topic] += 1
            seen.update((topic, *field) for field in set(_fields(value)))
    declared = {(topic, *field) for topic, spec in SPECS.items() for field in _declared(spec)}
    declared |= {("fares", name, "number") for name in FARE_NUMBERS} | {("fares", "window_start", "string")}
    paths = {d[:2] for d in declared}
    return {(*key, n, round(n / totals[key[0]], 9), key in declared or (key[2] == "null" and key[:2] in paths)) for key, n in seen.items()}


def _declared(spec, path=()):
    for key, kind in spec.items():
        yield ".".join((*path, key)), kind if isinstance(kind, str) else "object"
        if isinstance(kind, dict):
            yield from _declared(kind, (*path, key))


def _rounded(rows):
    return {(r.topic, r.path, r.kind, r.n_lines, round(r.share, 9), r.declared) for r in rows}


def test_field_profile_of_odd_lines(spark):
    # Made-up log lines: deep nesting, dotted, empty and repeated paths, arrays, and text that is no object.
    texts = ['{"a":{"b":{"c":{"d":{"e":{"f":1}}}}}}', '{"a.b":1,"a":{"b":2}}', '{"":{"":null},"timestamp":null}', '{}', '[{"x":1}]', '{"l":[{"x":1}],"ok":true}',
             '{"a":{"b":{"c":{"d":{"e":{"f":{"g":{"h":{"i":"deep"}}}}}}}}}', '{"a":1', '', '{"state":"{{{{{{"}', '{"details":"text","n":1e400}']
    lines = spark.createDataFrame([("telem-0.jsonl", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    routes = spark.createDataFrame([("telem", "telem", "source")], "topic string, file_stem string, role string")
    assert _rounded(profile.log_field_profile(lines, routes).collect()) == _plain_profile(lines.collect(), routes.collect())
    assert profile.log_field_profile(lines.limit(0), routes).count() == 0
