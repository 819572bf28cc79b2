"""Golden cases for annotation and metadata parsing, one per rule."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model as M
from crowdsift.functions import payloads as P
from crowdsift.operators import encode as ENC
from crowdsift.operators import normalize as N
from helpers import record, records_df

M_ = '"tool":1,"frame":0,"details":[2]'

ACCEPTED = [
    ('[{"task":"T","value":2}]', [("T", 2, None)]),
    ('[{"task":"T","value":2.7}]', [("T", 2, None)]),
    ('[{"task":"T","value":-2.7}]', [("T", -2, None)]),
    ('[{"task":"T","value":[0,2,2]}]', [("T", 0, None), ("T", 2, None), ("T", 2, None)]),
    ('[{"task":"T","value":[]}]', []),
    ("[]", []),
]


SINGLE_CASES = {
    "survey": '[{"task":"T","value":{"choice":"A","answers":{"n":"1","d":["p","q"]},"filters":{}}}]',
    "mixed": '[{"task":"T","value":[1,{"choice":"A","answers":{},"filters":{"c":"red"}}]}]',
    "apart": '[{"task":"T","value":[{%s,"x1":1,"y1":2,"x2":3.5,"y2":4}]}]' % M_,
    "same_x": '[{"task":"T","value":[{%s,"x1":1,"y1":2,"x2":1,"y2":9}]}]' % M_,
    "digits": '[{"task":"T","value":[{%s,"x10":3,"y10":4,"x0":1,"y0":2,"x2":5,"y2":6}]}]' % M_,
    "extra": '[{"task":"T","value":[{%s,"x1":1,"y1":2,"r1":5}]}]' % M_,
    "no_points": '[{"task":"T","value":[{%s}]}]' % M_,
}


@pytest.fixture(scope="module")
def parsed(spark):
    """Every golden payload of this module, parsed in one job; keyed by payload text."""
    payloads = [p for p, _ in ACCEPTED] + list(SINGLE_CASES.values()) + REJECTED
    df = records_df(spark, [record(i, p) for i, p in enumerate(payloads)])
    rows = {r.id: r for r in N.parse_records(df).collect()}
    return {i: rows[i] for i in range(len(payloads))}, payloads


def _parse(parsed, annotations):
    rows, payloads = parsed
    return rows[payloads.index(annotations)]


@pytest.mark.parametrize("payload,expected", ACCEPTED)
def test_simple_values(parsed, payload, expected):
    row = _parse(parsed, payload)
    assert row.reason is None
    assert [(r.task, r.value, r.choice) for r in row.rows] == expected


def test_survey_object_and_text_answer_becomes_list(parsed):
    row = _parse(parsed, SINGLE_CASES["survey"])
    assert row.reason is None
    (r,) = row.rows
    assert (r.kind, r.choice, r.answers, r.filters, r.item_index) == ("survey", "A", {"d": ["p", "q"], "n": ["1"]}, {}, 0)


def test_mixed_array_keeps_order(parsed):
    row = _parse(parsed, SINGLE_CASES["mixed"])
    assert row.reason is None
    assert [(r.kind, r.value, r.choice, r.filters) for r in row.rows] == [
        ("multiple", 1, None, None),
        ("survey", None, "A", {"c": "red"}),
    ]


def _marks(row):
    return [[(p.x, p.y) for p in r.points] for r in row.rows]


def test_drawing_keeps_tool_and_frame_apart(parsed):
    row = _parse(parsed, SINGLE_CASES["apart"])
    (r,) = row.rows
    assert (r.tool, r.frame, r.details) == (1, 0, [2])
    assert _marks(row) == [[(1.0, 2.0), (3.5, 4.0)]]


def test_drawing_points_sharing_x_are_kept(parsed):
    row = _parse(parsed, SINGLE_CASES["same_x"])
    assert _marks(row) == [[(1.0, 2.0), (1.0, 9.0)]]


def test_drawing_multi_digit_suffix_orders_by_length(parsed):
    row = _parse(parsed, SINGLE_CASES["digits"])
    assert [p.suffix for p in row.rows[0].points] == ["0", "2", "10"]
    assert _marks(row) == [[(1.0, 2.0), (5.0, 6.0), (3.0, 4.0)]]


def test_drawing_extra_key_in_group_is_ignored(parsed):
    row = _parse(parsed, SINGLE_CASES["extra"])
    assert _marks(row) == [[(1.0, 2.0)]]


def test_drawing_without_points_has_empty_marking(parsed):
    row = _parse(parsed, SINGLE_CASES["no_points"])
    assert row.reason is None and _marks(row) == [[]]


REJECTED = [
    None,
    "not json",
    "{}",
    "[1]",
    '[{"task":"T"}]',
    '[{"task":5,"value":1}]',
    '[{"task":"T","value":"text"}]',
    '[{"task":"T","value":"1"}]',
    '[{"task":"T","value":true}]',
    '[{"task":"T","value":null}]',
    '[{"task":"T","value":["a"]}]',
    '[{"task":"T","value":[null]}]',
    '[{"task":"T","value":[[1]]}]',
    '[{"task":"T","value":3000000000}]',
    '[{"task":"T","value":{"choice":"A","answers":{}}}]',
    '[{"task":"T","value":{"choice":"A","answers":{"n":1},"filters":{}}}]',
    '[{"task":"T","value":{%s,"x1":1,"y1":2}}]' % M_,
    '[{"task":"T","value":[{"tool":1,"x1":1,"y1":2}]}]',
    '[{"task":"T","value":[{%s,"x1":1}]}]' % M_,
    '[{"task":"T","value":[{%s,"x":1,"y":2}]}]' % M_,
    '[{"task":"T","value":[{"tool":1.5,"frame":0,"details":[]}]}]',
    '[{"task":"T","value":[{%s,"x1":"1","y1":2}]}]' % M_,
]


@pytest.mark.parametrize("payload", REJECTED)
def test_rejected_annotations(parsed, payload):
    row = _parse(parsed, payload)
    assert row.reason is not None and row.reason != ""


def test_metadata_rules(spark):
    cases = {
        1: ("{}", True),
        2: ('{"session":"x"}', True),
        3: ('{"viewport":{"width":10.7}}', True),
        4: ('{"utc_offset":3600}', False),
        5: ('{"subject_dimensions":[]}', True),
        6: ('{"subject_dimensions":[null]}', True),
        7: ('{"subject_dimensions":[null,{"clientWidth":5}]}', True),
        8: ('{"viewport":{"width":null}}', False),
        9: (None, False),
        10: ("[]", False),
        11: ('{"viewport":{"width":1e12}}', False),
        12: ('{"user_agent":null,"viewport":null}', True),
    }
    df = records_df(spark, [record(i, "[]", m) for i, (m, _) in cases.items()])
    got = {r.id: r for r in N.parse_records(df).collect()}
    for i, (_, ok) in cases.items():
        assert (got[i].reason is None) == ok, (i, got[i].reason)
    assert got[3].meta.viewport == {"width": 10}
    assert got[7].meta.subject_dimensions == [None, {"clientWidth": 5}]
    assert all(v is None for v in got[1].meta.asDict().values())


def test_one_bad_annotation_rejects_whole_record(spark):
    df = records_df(spark, [record(1, '[{"task":"T","value":1},{"task":"T","value":"x"}]')])
    nz = N.normalize(df, on_error=N.QUARANTINE)
    assert nz.annotations.count() == 0
    assert nz.classifications.count() == 0
    assert nz.rejected.count() == 1


def test_fail_mode_raises(spark):
    df = records_df(spark, [record(1, "[]"), record(2, "{}")])
    with pytest.raises(Exception, match="rejected classification 2"):
        N.normalize(df, on_error=N.FAIL).classifications.collect()


def test_fail_mode_checks_only_selected_project(spark):
    df = records_df(spark, [record(1, "[]", project_id=1), record(2, "{}", project_id=2)])
    assert N.normalize(df, project_id=1, on_error=N.FAIL).classifications.count() == 1


# Random payloads built from the grammar of the rules, compared with the Python model.
_scalar = st.one_of(
    st.integers(-(2**40), 2**40),
    st.floats(-1e6, 1e6, allow_nan=False),
    st.text(max_size=3),
    st.booleans(),
    st.none(),
)
_point_key = st.sampled_from(["x1", "y1", "x2", "y2", "x10", "y10", "r1", "x", "y", "xa", "ya"])
_mark = st.fixed_dictionaries(
    {"tool": st.integers(-3, 3), "frame": st.integers(0, 3), "details": st.lists(st.integers(0, 5), max_size=3)},
    optional={"extra": _scalar},
).flatmap(lambda d: st.dictionaries(_point_key, st.floats(-1e4, 1e4, allow_nan=False), max_size=5).map(lambda p: {**d, **p}))
_survey = st.fixed_dictionaries(
    {
        "choice": st.one_of(st.text(max_size=3), st.integers()),
        "answers": st.dictionaries(st.text(max_size=2), st.one_of(st.text(max_size=2), st.lists(st.text(max_size=2), max_size=2), st.integers()), max_size=2),
        "filters": st.dictionaries(st.text(max_size=2), st.one_of(st.text(max_size=2), st.integers()), max_size=2),
    }
)
_item = st.one_of(st.integers(-5, 5), st.floats(-10, 10, allow_nan=False), _survey, _mark, _scalar)
_value = st.one_of(_item, st.lists(_item, max_size=4))
_annotation = st.fixed_dictionaries({"task": st.one_of(st.sampled_from(["T0", "T1", "init"]), st.integers())}, optional={"value": _value})
_payloads = st.lists(st.lists(_annotation, max_size=3).map(json.dumps), min_size=20, max_size=40)


@settings(max_examples=3, deadline=None)
@given(_payloads)
def test_random_accepted_payloads_round_trip_through_json(spark, payloads):
    df = records_df(spark, [record(i, p) for i, p in enumerate(payloads)])
    ok = N.accepted(N.parse_records(df), N.QUARANTINE)
    written = ok.select("id", "rows", ENC.annotations_json(F.col("rows")).alias("annotations"))
    again = N.parse_records(records_df(spark, [record(r.id, r.annotations) for r in written.collect()]))
    before = {r.id: r.rows for r in written.collect()}
    for r in again.collect():
        assert r.reason is None, r.reason
        strip = [(x.task, x.value, x.choice, x.answers, x.filters, [(p.x, p.y) for p in x.points or []], x.frame, x.tool, x.details) for x in r.rows]
        orig = [(x.task, x.value, x.choice, x.answers, x.filters, [(p.x, p.y) for p in x.points or []], x.frame, x.tool, x.details) for x in before[r.id]]
        assert strip == orig


# Made-up, mostly malformed payload text: no input may fail the parse, only be rejected.
_junk = st.one_of(
    st.text(max_size=40),
    st.sampled_from(['[{"task":"T","value":1e400}]', '{"viewport":{"w":1e400}}', "[" * 50 + "]" * 50,
                     '[{"task":"T","value":[{"tool":1,"frame":0,"details":[1e30]}]}]', '{"subject_dimensions":[[1]]}']),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(_junk, _junk), min_size=20, max_size=40))
def test_arbitrary_text_is_rejected_not_fatal(spark, pairs):
    df = records_df(spark, [record(i, a, m) for i, (a, m) in enumerate(pairs)])
    parsed = N.parse_records(df)
    rows = parsed.select("id", "reason").collect()
    assert len(rows) == len(pairs)
    nz = N.normalize(df, on_error=N.QUARANTINE)
    assert nz.classifications.count() + nz.rejected.count() == len(pairs)
    nz.annotations.collect()
    nz.metadata.collect()


def test_coordinates_are_finite_numbers_in_any_notation(spark):
    good = ["-0.5", "1e3", "12", "0.1", "123456789012345678901234567890.5", "9007199254740993", "1.7e308"]
    bad = ['"5"', "1e999", "true", "null", "[1]", '"-"']
    marks = [f'[{{"task": "T0", "value": [{{"tool": 0, "frame": 0, "details": [], "x1": {c}, "y1": 1}}]}}]' for c in good + bad]
    parsed = N.parse_records(records_df(spark, [record(i, m) for i, m in enumerate(marks)]))
    rows = {r.id: r for r in parsed.select("id", "reason", "rows").collect()}
    assert [rows[i].rows[0].points[0].x for i in range(len(good))] == [float(c) for c in good]
    assert [rows[i].reason is None for i in range(len(marks))] == [True] * len(good) + [False] * len(bad)


def test_coordinates_are_read_without_casting_variants(spark):
    assert "try_variant_get" not in str(P._coordinates(F.col("mark")))


def test_marks_give_the_same_rows_in_any_notation(spark):
    # Made-up marks: each with plain numbers, and again with an exponent, which takes the general rules.
    fields = ["", ',"x1":5,"y1":-2.5', ',"r1":3,"x1":5,"y1":6', ',"r2":3,"x1":5,"y1":6', ',"x1":5', ',"x1":5,"y2":6', ',"x1":"5","y1":6']
    fields.append("".join(f',"x{i}":{i}.25,"y{i}":{i}' for i in range(12)))
    marks = [f'{{"tool":{tool},"frame":0,"details":[2,-1]{f}}}' for f in fields for tool in ("1", "1e0")]
    texts = [f'[{{"task":"T","value":[7,{m}]}}]' for m in marks]
    rows = {r.id: r for r in N.parse_records(records_df(spark, [record(i, t) for i, t in enumerate(texts)])).collect()}
    for i in range(0, len(marks), 2):
        assert (rows[i].rows, rows[i].reason) == (rows[i + 1].rows, rows[i + 1].reason), marks[i]
    assert [rows[i].reason is None for i in range(0, len(marks), 2)] == [True, True, True, False, False, False, False, True]
    assert [p.suffix for p in rows[len(marks) - 1].rows[1].points] == [str(i) for i in range(12)]
