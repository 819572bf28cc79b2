"""Drawing consensus against brute force over all pairs of marks."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from crowdsift import queries as Q
from crowdsift.operators import drawings
from crowdsift.operators import normalize as N
from crowdsift.sources import tables as TB

MARKS = (
    "alike struct<workflow_id: long, subject_id: long, task: string, tool: int, frame: int, size: int>, "
    "volunteer struct<user_id: long, record: long>, points array<struct<x: double, y: double>>"
)


def plain(rows, distance=10.0, volunteers=3):
    """Features by comparing every mark with every other one."""
    groups, out = defaultdict(list), []
    for alike, volunteer, points in rows:
        groups[tuple(alike)].append((tuple(volunteer), [tuple(p) for p in points]))
    for alike, marks in groups.items():
        near = [
            [j for j, (_, q) in enumerate(marks) if all((a - c) ** 2 + (b - d) ** 2 <= distance**2 for (a, b), (c, d) in zip(p, q, strict=True))]
            for _, p in marks
        ]
        left = {i for i, js in enumerate(near) if len({marks[j][0] for j in js}) >= volunteers}
        while left:
            feature, queue = set(), [left.pop()]
            while queue:
                i = queue.pop()
                feature.add(i)
                queue += [j for j in near[i] if j in left]
                left -= set(near[i])
            points = list(zip(*(marks[i][1] for i in feature), strict=True))
            means = [tuple(sum(p[c] for p in of) / len(of) for c in (0, 1)) for of in points]
            out.append((*alike[:5], len(feature), len({marks[i][0] for i in feature}), means))
    return sorted(out, key=repr)


def same(got, expected):
    found = sorted(((*tuple(r)[:7], [tuple(p) for p in r.points]) for r in got), key=lambda r: repr((*r[:7], [[round(c, 3) for c in p] for p in r[7]])))
    expected = sorted(expected, key=lambda r: repr((*r[:7], [[round(c, 3) for c in p] for p in r[7]])))
    assert [r[:7] for r in found] == [r[:7] for r in expected]
    for a, b in zip(found, expected, strict=True):
        assert [c for p in a[7] for c in p] == pytest.approx([c for p in b[7] for c in p])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_match_brute_force(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    marks = drawings.marks(N.accepted(N.parse_records(TB.campaign_records(spark, tables)), N.QUARANTINE))
    expected = plain(marks.collect())
    assert expected
    same(Q.drawing_consensus(spark, tables).collect(), expected)


@pytest.mark.parametrize("block", [drawings.BLOCK, 3])
def test_crowded_subject_with_chains_ties_and_missing_tasks(spark, monkeypatch, block):
    monkeypatch.setattr(drawings, "BLOCK", block)
    rng = random.Random(8)
    rows = []
    for i in range(400):
        # Whole numbers make distances of exactly 10 common, and many marks equal.
        volunteer = (rng.randrange(6), None) if i % 5 else (None, i)
        spot = (rng.randrange(-60, 60), rng.choice([0, 3, 8, 40]))
        size = 1 + i % 2
        points = [(float(spot[0] + 2 * k), float(spot[1] + k * rng.randrange(12))) for k in range(size)]
        rows.append(((1, 5, None if i % 3 else "T", 0, 0, size), volunteer, points))
    rows += [((1, 6, "T", 0, 0, 1), (u, None), [(x, 1e17)]) for u in range(3) for x in (1e150, -1e150)]
    same(drawings.consensus(spark.createDataFrame(rows, MARKS)).collect(), plain(rows))


def test_no_marks(spark):
    assert drawings.consensus(spark.createDataFrame([], MARKS)).collect() == []
