"""Which fields occur in the JSON payloads, to notice new, changed or broken ones.

Payloads may nest to any depth, which column expressions can't follow, so each record's JSON is walked in
Python. Every batch of records is counted there, and only the counts are shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift.functions import times as TM

PAYLOADS = ("metadata", "annotations")
_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers are only counted, so all become floats; whole ones of any length are then fine.
_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_refuse)


def _fields(text: str) -> Counter[tuple[str, str]]:
    """How often each path and type of value occurs in one payload."""
    try:
        waiting = [("$", _DECODER.decode(text))]
    except (ValueError, RecursionError):
        return Counter({("$", "invalid"): 1})
    found: Counter[tuple[str, str]] = Counter()
    while waiting:
        path, value = waiting.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", item) for item in value]
    return found


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for payload in PAYLOADS:
            values: Counter[tuple[str, str]] = Counter()
            seen: dict[tuple[str, str], list[float]] = {}
            for text, at in zip(frame[payload], frame["at"], strict=True):
                for field, n in _fields(text).items() if text is not None else ():
                    values[field] += n
                    seen.setdefault(field, []).append(at)
            for (path, kind), times in seen.items():
                # Half of a surrogate pair, which JSON can escape, has no UTF-8 form.
                name = path.encode("utf-8", "replace").decode()
                known = pd.Series(times, dtype="float64")
                rows.append((payload, name, kind, values[path, kind], len(times), known.min(), known.max()))
        yield pd.DataFrame(rows, columns=["payload", "path", "json_type", "values", "records", "first", "last"])


def payload_fields(records: DataFrame) -> DataFrame:
    """One row per payload, path and JSON type that occurs: in how many values and records, and when those
    were first and last created.

    The whole payload is ``$``; a member adds a dot and its key, a list item ``[]``. Of repeated keys the last
    counts. Text that is not JSON, or nested too deeply to parse (thousands of levels), is one value of type
    ``invalid``. Null payloads give nothing.
    """
    at = F.timestamp_diff("MICROSECOND", TM.epoch(), F.col("created_at")).cast("double")
    parts = records.select(*PAYLOADS, at.alias("at")).mapInPandas(
        _counted, "payload string, path string, json_type string, values long, records long, first double, last double"
    )
    as_time = lambda micros: F.timestamp_add("MICROSECOND", micros.cast("long"), TM.epoch())
    return parts.groupBy("payload", "path", "json_type").agg(
        F.sum("values").alias("values"),
        F.sum("records").alias("records"),
        as_time(F.min("first")).alias("first_seen"),
        as_time(F.max("last")).alias("last_seen"),
    )
