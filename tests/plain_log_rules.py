"""A plain-Python reading of the log rules, used only to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math

WS = None  # str.strip(None): any Unicode white space

POINT = {"x": "number", "y": "number"}
SPECS = {
    "telem": {"details": {"id": "number", "location": POINT, "state": "string"},
              "timestamp": "number", "event_type": "string"},
    "ride_req": {"details": {"client_id": "number", "pickup_location": POINT, "dropoff_location": POINT,
                             "order_id": "number"},
                 "timestamp": "number", "event_type": "string"},
    "ride_done": {"details": {"client_id": "number", "pickup_location": POINT, "status": "string",
                              "dropoff_location": POINT, "order_id": "number"},
                  "timestamp": "number", "event_type": "string"},
}
FARE_NUMBERS = ("grid_x", "grid_y", "taxis", "orders", "fare")


def _reject(_):
    raise ValueError("not standard JSON")


def clean(line: str) -> str:
    s = line.strip(WS)
    if s.startswith("\ufeff"):
        s = s[1:]
    return s.strip(WS)


def parse_object(line: str):
    try:
        v = json.loads(clean(line), parse_constant=_reject)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def kind(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def conforms(obj: dict, spec: dict) -> bool:
    for key, want in spec.items():
        if key not in obj or obj[key] is None:
            continue
        value = obj[key]
        if isinstance(want, dict):
            if kind(value) != "object" or not conforms(value, want):
                return False
        elif kind(value) != want:
            return False
    return True


def is_wall_clock(text) -> bool:
    import datetime
    if not isinstance(text, str) or len(text) != 19:
        return False
    try:
        datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return text[4] == "-" and text[10] == " "


def reason(topic: str, line: str) -> str | None:
    if line.strip(WS) == "":
        return "blank"
    obj = parse_object(line)
    if obj is None:
        return "not_json"
    if topic == "fares":
        if not is_wall_clock(obj.get("window_start")):
            return "missing_time"
        if any(kind(obj.get(k)) not in (None, "number") for k in FARE_NUMBERS):
            return "bad_type"
        return None
    if kind(obj.get("timestamp")) != "number":
        return "missing_time"
    if not conforms(obj, SPECS[topic]):
        return "bad_type"
    return None


def topic_of(file_name: str, routes: list[tuple[str, str, str]], roles) -> str | None:
    best = None
    for topic, stem, role in routes:
        if role in roles and file_name.startswith(stem + "-"):
            if best is None or len(stem) > len(best[1]):
                best = (topic, stem)
    return best[0] if best else None


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def as_float(v):
    return None if v is None else float(v)


def floor_millis(ts: float) -> int:
    return math.floor(ts * 1000)
