"""Volunteer reliability against a plain Python model of the same rounds."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from crowdsift import queries as Q
from crowdsift.operators import crowd, reliability
from crowdsift.operators import normalize as N
from crowdsift.sources import tables as TB

COUNTED = "workflow_id long, subject_id long, task string, volunteer struct<user_id: long, record: long>, value int"

COUNTED_NAMES = ["workflow_id", "subject_id", "task", "volunteer", "value"]


def plain(rows, rounds=10):
    """Reliability by volunteer and probability by question and value, with products instead of logs."""
    questions, kinds = defaultdict(dict), defaultdict(set)
    for workflow, subject, task, volunteer, value in rows:
        questions[workflow, subject, task][tuple(volunteer)] = value
        kinds[workflow, task].add(value)
    likely = {
        q: {v: list(given.values()).count(v) / len(given) for v in given.values()} for q, given in questions.items()
    }
    for _ in range(rounds):
        sums = defaultdict(list)
        for q, given in questions.items():
            for volunteer, value in given.items():
                sums[volunteer].append(likely[q][value])
        r = {volunteer: (1 + sum(p)) / (2 + len(p)) for volunteer, p in sums.items()}
        for q, given in questions.items():
            k = len(kinds[q[0], q[2]])
            weight = {
                v: math.prod(r[u] if chose == v else (1 - r[u]) / (k - 1) for u, chose in given.items()) for v in likely[q]
            }
            likely[q] = {v: w / sum(weight.values()) for v, w in weight.items()}
    return {u: (len(sums[u]), r[u]) for u in r}, {(*q, v): p for q, of in likely.items() for v, p in of.items()}


def close(got, expected):
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-12), key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ten_rounds_match_the_plain_model(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ok = N.accepted(N.parse_records(TB.campaign_records(spark, tables)), N.QUARANTINE)
    volunteers, answers = plain(crowd.counted_answers(ok).select(*COUNTED_NAMES).collect())
    found = Q.volunteer_reliability(spark, tables)
    close({r.user_id: (r.answers, r.reliability) for r in found.collect()}, {u: v for (u, _), v in volunteers.items() if u is not None})
    # The second table is delivered beside the first.
    beside = os.path.join(os.path.dirname(_folder(found)), "answers")
    close({tuple(r)[:4]: r.probability for r in spark.read.parquet(beside).collect()}, answers)


def _folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_missing_tasks_only_values_and_no_answers(spark):
    rows = [
        (1, 5, None, (7, None), 0), (1, 5, None, (8, None), 1), (1, 5, None, (None, 3), 1), (1, 6, None, (7, None), 2),
        (1, 5, "T", (7, None), 4), (2, 5, "T", (8, None), 4), (2, 5, "T", (9, None), 4),
    ]
    found = reliability.estimate(spark.createDataFrame(rows, COUNTED))
    volunteers, answers = plain(rows)
    close({r.user_id: (r.answers, r.reliability) for r in found.volunteers.collect()}, {u: volunteers[u, None] for u in (7, 8, 9)})
    close({tuple(r)[:4]: r.probability for r in found.answers.collect()}, answers)
    assert [df.collect() for df in reliability.estimate(spark.createDataFrame([], COUNTED))] == [[], []]


def test_many_voters_do_not_run_out_of_range(spark):
    rows = [(1, s, "T", (u, None), int(u % 10 == s)) for s in range(3) for u in range(1500)]
    found = reliability.estimate(spark.createDataFrame(rows, COUNTED))
    assert all(r.probability == pytest.approx(float(r.value == 0)) for r in found.answers.collect())
