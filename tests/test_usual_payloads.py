"""Payloads of the usual form are read by a schema, with the result that the general rules give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crowdsift.functions import payloads as P
from crowdsift.functions import usual_payloads as U
from crowdsift.functions import variant as V
from crowdsift.operators import normalize as N
from helpers import record, records_df

_MARK = '{"tool": 1, "frame": 0, "details": [2, 0], %s}'


def _marks(*coordinates: str) -> str:
    return '[{"task": "T0", "value": [%s]}]' % ", ".join(_MARK % c for c in coordinates)


def _survey(answers: str, filters: str = "{}") -> str:
    return '{"choice": "FOX", "answers": %s, "filters": %s}' % (answers, filters)


USUAL = [
    "[]",
    '[{"task": "T0", "value": 3}, {"task": "é", "value": -2.7}, {"task":"T1","value":[]}, {"task": "T0", "value": [0,4]}]',
    _marks('"x1": 5, "y1": 6.25', '"x10": 1, "y10": 2, "x2": -3.5, "y2": 4, "r2": 9.1'),
    '[{"task":"T","value":[{"x0":1.0,"y0":2,"details":[],"frame":0,"tool":3},{"tool":1,"frame":0,"details":[]}]}]',
    '[{"task": "value", "value": [%s]}]' % _survey('{"b": ["Y", "N"], "a": "x1", "c": []}', '{"n": "1", "k": "value"}'),
    '[{"task": "T0", "value": %s}]' % _survey("{}"),
]
OTHER = [
    None,
    "",
    "{}",
    "[] []",
    '[{"task": "T0", "value": 3},]',
    '[{"task": "T0", "value": 3}, ]',
    '[{"task": "T0", "value": "3"}]',
    '[{"task": "T0", "value": 03}]',
    '[{"task": "T0", "value": 3000000000}]',
    '[{"task": "T0", "value": [1, ]}]',
    '[{"task": "T0", "task": "T1", "value": 1}]',
    _marks('"x1": 5'),
    _marks('"x1": 5, "y2": 6'),
    _marks('"x1": -0.0, "y1": 1e3'),
    _marks('"x1": 5, "y1": 6, "x1": 5, "y1": 6'),
    _marks('"y1": 5, "x1": 6'),
    '[{"task": "T0", "value": [{"tool": 1, "tool": 1, "details": [], "x1": 5, "y1": 6}]}]',
    '[{"task": "T0", "value": [{"tool": 1, "frame": 0, "details": [], }]}]',
    '[{"task": "T0", "value": [%s]}]' % _survey('{"a": "Y", "a": "N"}'),
    '[{"task": "T0", "value": [%s]}]' % _survey('{"value": ["Y"], "b": "[1]"}'),
    '[{"task": "T0", "value": "n/a"}, {"task": "T1", "value": [3]}, %s' % _marks('"x1": 5, "y1": 6')[1:],
    r'["{\"task\": \"T0\", \"value\": 1}", {"task": "T1", "value": 2}]',
    '[{"task": "T0", "value": [%s, 1]}]' % _survey('{"a": "\\u0041"}'),
]
USUAL_METADATA = [
    "{}",
    '{"viewport": {"width": 9.7, "height": -8}, "user_agent": "é {a}", "live": true, "n": 4, "utc_offset": null}',
    '{"subject_dimensions": [null, {"b": 1, "a": 2}], "viewport": null, "started_at": "x"}',
]
OTHER_METADATA = [
    None,
    "[]",
    '{"utc_offset": 3600}',
    '{"utc_offset":true}',
    '{"viewport": "wide"}',
    '{"viewport": {"width": 1, "width": 2}}',
    '{"subject_dimensions": {"a": 1}}',
    '{"a": 1, "a": 1}',
    '{"a": 1, }',
    '{"a": {"b": 1}}',
]


def _rows(spark, texts):
    return records_df(spark, [record(i, a, m) for i, (a, m) in enumerate(texts)])


def test_usual_payloads_are_recognised(spark):
    texts = [(a, "{}") for a in USUAL + OTHER] + [("[]", m) for m in USUAL_METADATA + OTHER_METADATA]
    found = _rows(spark, texts).select(
        "annotations", "metadata", U.annotations(F.col("annotations")).isNotNull().alias("a"),
        U.metadata(F.col("metadata")).isNotNull().alias("m"),
    )
    for row in found.collect():
        assert row["a"] == (row["annotations"] in USUAL), row["annotations"]
        assert row["m"] == (row["metadata"] in USUAL_METADATA), row["metadata"]


@pytest.mark.parametrize("annotations", [USUAL, OTHER])
def test_annotations_equal_those_of_the_general_rules(spark, annotations):
    parsed = N.parse_records(_rows(spark, [(a, "{}") for a in annotations]))
    general = P.annotation_rows(V.as_array(V.parse(F.col("annotations"))))
    for row in parsed.select("annotations", F.to_json("rows").alias("a"), F.to_json(general).alias("b")).collect():
        assert row["a"] == row["b"], row["annotations"]


def test_a_mark_with_many_points(spark):
    points = ", ".join(f'"x{i}": {i}.5, "y{i}": {i}' for i in range(50_000))
    row = N.parse_records(_rows(spark, [(_marks(points), "{}")])).select("reason", F.col("rows")[0]["points"]).first()
    assert row[0] is None and len(row[1]) == 50_000 and tuple(row[1][49_999]) == ("49999", 49999.5, 49999.0)
