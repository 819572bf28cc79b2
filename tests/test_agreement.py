"""Agreement beyond chance and accuracy on known answers against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from crowdsift import queries as Q
from crowdsift.operators import agreement, answers, crowd
from crowdsift.operators import normalize as N
from crowdsift.sources import tables as TB

COUNTED = "workflow_id long, subject_id long, task string, volunteer struct<user_id: long, record: long>, value int"


def plain_agreement(counted):
    """Krippendorff's alpha by listing ordered pairs of answers."""
    tasks = defaultdict(lambda: defaultdict(list))
    for r in counted:
        tasks[r.workflow_id, r.task][r.subject_id].append(r.value)
    out = {}
    for key, subjects in tasks.items():
        units = [values for values in subjects.values() if len(values) > 1]
        n = sum(map(len, units))
        if n:
            observed = sum(sum(a != b for a, b in permutations(values, 2)) / (len(values) - 1) for values in units) / n
            counts = Counter(v for values in units for v in values)
            expected = sum(a * b for (_, a), (_, b) in permutations(counts.items(), 2)) / (n * (n - 1))
            out[key] = (len(units), n, observed, expected, 1 - observed / expected if expected else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_campaigns_match_plain_python(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    records = TB.campaign_records(spark, tables)
    ok = N.accepted(N.parse_records(records), N.QUARANTINE)
    expected = plain_agreement(crowd.counted_answers(ok).collect())
    got = {(r.workflow_id, r.task): tuple(r)[2:] for r in Q.task_agreement(spark, tables).collect()}
    assert got.keys() == expected.keys() and len(got) > 0
    assert all(got[key] == pytest.approx(value) for key, value in expected.items())

    by_id, known, first = {r.id: r for r in records.collect()}, defaultdict(set), {}
    singles = sorted(answers.single_choice_answers(ok).collect(), key=lambda a: (by_id[a.id].created_at, a.id, a.annotation_index))
    for a in singles:
        r = by_id[a.id]
        for subject in {int(s) for s in (r.subject_ids or "").split(",") if s}:
            question = (r.workflow_id, subject, a.task)
            if r.gold_standard:
                known[question].add(a.value)
            else:
                first.setdefault((question, r.user_id, None if r.user_id is not None else r.id), a.value)
    judged = [(q, user, value, *known[q]) for (q, user, _), value in first.items() if len(known[q]) == 1]
    total, right = Counter(user for _, user, *_ in judged), Counter(user for _, user, value, truth in judged if value == truth)
    found = agreement.known_answer_accuracy(ok)
    volunteers = {r.user_id: tuple(r)[1:] for r in Q.known_answer_accuracy(spark, tables).collect()}
    assert volunteers == {u: (n, right[u], right[u] / n) for u, n in total.items() if u is not None} and volunteers
    confused = Counter((q[0], q[2], truth, value) for q, _, value, truth in judged)
    assert {tuple(r)[:4]: r.answers for r in found.given.collect()} == confused


def test_same_answers_and_single_answers(spark):
    rows = [(1, 5, None, (u, None), 3) for u in range(3)] + [(1, 6, None, (9, None), 4), (2, 5, "T", (9, None), 4)]
    got = agreement.task_agreement(spark.createDataFrame(rows, COUNTED)).collect()
    assert [tuple(r) for r in got] == [(1, None, 1, 3, 0.0, 0.0, None)]
    assert agreement.task_agreement(spark.createDataFrame([], COUNTED)).collect() == []
