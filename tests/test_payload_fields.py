"""Fields of JSON payloads against hand-made cases and a plain recursive walk."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from helpers import T0, record, records_df

from crowdsift import queries as Q
from crowdsift.operators.payload_fields import payload_fields
from crowdsift.sources import tables as TB


def counts(df):
    return {(r.payload, r.path, r.json_type): (r["values"], r.records) for r in df.collect()}


def test_odd_payloads(spark):
    # Payloads made up for the test, some of them broken on purpose.
    rows = [
        record(1, "[]", '{"a":1,"a":"last","\\u0062":{"c":null}}'),
        record(2, '[{"x":[1,true,[]]},{"x":2.5}]', "{", created_at=T0 + dt.timedelta(days=1)),
        record(3, "[NaN]", None),
        record(4, "1" * 5000, '{"b.c":null,"\\ud800":0} '),
        record(5, None, "", created_at=T0 - dt.timedelta(days=1)),
        record(6, "[" * 200_000, '"text" more'),
    ]
    got = payload_fields(records_df(spark, rows))
    assert counts(got) == {
        ("metadata", "$", "object"): (2, 2),
        ("metadata", "$", "invalid"): (3, 3),
        ("metadata", "$.a", "string"): (1, 1),
        ("metadata", "$.b", "object"): (1, 1),
        ("metadata", "$.b.c", "null"): (2, 2),
        ("metadata", "$.?", "number"): (1, 1),
        ("annotations", "$", "array"): (2, 2),
        ("annotations", "$", "number"): (1, 1),
        ("annotations", "$", "invalid"): (2, 2),
        ("annotations", "$[]", "object"): (2, 1),
        ("annotations", "$[].x", "array"): (1, 1),
        ("annotations", "$[].x", "number"): (1, 1),
        ("annotations", "$[].x[]", "number"): (1, 1),
        ("annotations", "$[].x[]", "boolean"): (1, 1),
        ("annotations", "$[].x[]", "array"): (1, 1),
    }
    broken = got.where("payload = 'metadata' and json_type = 'invalid'").first()
    assert (broken.first_seen, broken.last_seen) == (T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=1))
    assert payload_fields(records_df(spark, [])).collect() == []


def test_equals_a_recursive_walk(spark, odd_dir):
    names = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}

    def walk(value, path="$"):
        yield path, names[type(value)]
        for key, member in value.items() if isinstance(value, dict) else ():
            yield from walk(member, f"{path}.{key}")
        for item in value if isinstance(value, list) else ():
            yield from walk(item, path + "[]")

    found = defaultdict(list)
    for r in TB.records(spark, odd_dir).collect():
        for payload in ("metadata", "annotations"):
            if r[payload] is not None:
                try:
                    fields = list(walk(json.loads(r[payload])))
                except ValueError:
                    fields = [("$", "invalid")]
                for field in fields:
                    found[payload, *field].append((r.id, r.created_at))
    expected = {k: (len(v), len(set(v)), min(t for _, t in v), max(t for _, t in v)) for k, v in found.items()}
    rows = Q.payload_fields(spark, odd_dir).collect()
    assert {(r.payload, r.path, r.json_type): (r["values"], r.records, r.first_seen, r.last_seen) for r in rows} == expected
