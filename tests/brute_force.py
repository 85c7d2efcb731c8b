"""A plain-Python statement of the rules, row by row, to check the Spark jobs against.

It is deliberately naive: Python's strict ``json`` parser, dictionaries and
sorting, over tables small enough to hold in memory.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

I64_MIN, I64_MAX = -(2 ** 63), 2 ** 63 - 1


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def _reject_constant(name):
    raise ValueError(name)


def classify(value: bytes | None):
    """(reason or None, raw text, message dict or None) for one record value."""
    if value is None:
        return "null_value", None, None
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, object_pairs_hook=lambda p: ("__obj__", p),
                         parse_constant=_reject_constant)
    except ValueError:
        return "bad_json", text, None
    if not (isinstance(obj, tuple) and obj[0] == "__obj__"):
        return "bad_json", text, None
    keys = [k for k, _ in obj[1]]
    if len(set(keys)) != len(keys):
        return "repeated_key", text, None
    d = dict(obj[1])
    if "id" not in d:
        return "missing_id", text, None
    if not (isinstance(d["id"], str) or _is_int(d["id"])):
        return "bad_id", text, None
    if "timestamp" not in d:
        return "missing_timestamp", text, None
    t = d["timestamp"]
    if not (_is_int(t) and I64_MIN <= t <= I64_MAX):
        return "bad_timestamp", text, None
    if "data" not in d:
        return "missing_data", text, None
    if not (d["data"] is None or isinstance(d["data"], str)):
        return "bad_data", text, None
    p = d.get("processingTimestamp")
    if "processingTimestamp" in d and not (p is None or (_is_int(p) and I64_MIN <= p <= I64_MAX)):
        return "bad_optional", text, None
    e = d.get("enrichmentData")
    if "enrichmentData" in d and not (e is None or isinstance(e, str)):
        return "bad_optional", text, None
    msg = {"id": d["id"] if isinstance(d["id"], str) else str(d["id"]), "timestamp": t,
           "data": d["data"], "processingTimestamp": p, "enrichmentData": e}
    return None, text, msg


def _ms(ts) -> int:
    return int(ts.timestamp() * 1000) if ts.tzinfo else int(
        ts.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000)


class Topic:
    """Distinct records of a folder's topic, classified."""

    def __init__(self, folder: str) -> None:
        t = pq.read_table(f"{folder}/topic_records.parquet").to_pylist()
        seen = {}
        for r in t:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
        self.records = list(seen.values())
        self.rows_with_copies = t
        self.valid = []
        self.invalid = []
        for r in self.records:
            reason, raw, msg = classify(r["value"])
            arrival = _ms(r["timestamp"])
            if reason is None:
                self.valid.append({**msg, "partition": r["partition"], "offset": r["offset"],
                                   "arrival_ms": arrival, "key": r["key"]})
            else:
                self.invalid.append({"partition": r["partition"], "offset": r["offset"],
                                     "arrival_ms": arrival, "raw": raw, "reason": reason})
        self.lookup = {r["id"]: r for r in pq.read_table(f"{folder}/lookup_entries.parquet").to_pylist()}
        self.replies = defaultdict(dict)
        for r in pq.read_table(f"{folder}/lookup_replies.parquet").to_pylist():
            self.replies[r["id"]][r["attempt"]] = r


def winner_key(m):
    """Sort key whose minimum is the winning message."""
    return (-m["timestamp"], m["arrival_ms"], m["partition"], m["offset"])


def debounce(valid, window_ms=2000):
    panes = defaultdict(list)
    for m in valid:
        panes[(m["id"], m["arrival_ms"] - m["arrival_ms"] % window_ms)].append(m)
    return {k: (min(v, key=winner_key), v) for k, v in panes.items()}


def latest(valid):
    best = {}
    for m in valid:
        if m["id"] not in best or winner_key(m) < winner_key(best[m["id"]]):
            best[m["id"]] = m
    return best


def nearest_rank(values, q):
    """The smallest value with at least a fraction q of the values at or below it."""
    s = sorted(values)
    for i, v in enumerate(s, start=1):
        if i * 10000 >= round(q * 10000) * len(s):
            return v
    return s[-1]


def remote(replies_for_id, max_retries=3, first_backoff=1000):
    """(attempts, succeeded, body, elapsed_ms) replaying recorded replies."""
    elapsed = 0
    attempts = 0
    for k in range(1, max_retries + 2):
        if k > 1:
            elapsed += first_backoff * 2 ** (k - 2)
        r = replies_for_id.get(k)
        attempts = k
        if r is not None:
            elapsed += r["latency_ms"]
            if r["status"] is not None and 200 <= r["status"] <= 299:
                return k, True, r["body"] if r["body"] is not None else "", elapsed
    return attempts, False, None, elapsed


def inspect(value):
    """(is_json, json_type, sorted distinct top-level keys) of one value."""
    if value is None:
        return False, None, None
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, object_pairs_hook=lambda p: ("__obj__", p),
                         parse_constant=_reject_constant)
    except ValueError:
        return False, None, None
    if isinstance(obj, tuple) and obj and obj[0] == "__obj__":
        return True, "object", sorted({k for k, _ in obj[1]})
    kind = ("null" if obj is None else "boolean" if isinstance(obj, bool) else
            "number" if isinstance(obj, (int, float)) else "string" if isinstance(obj, str)
            else "array")
    return True, kind, None


def norm_id(s: str) -> str:
    return s.strip().lower()
