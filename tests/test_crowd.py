"""Activity, sessions and consensus against plain Python over small rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import median

from helpers import T0, record, records_df

from crowdsift import queries as Q
from crowdsift.operators import answers, crowd
from crowdsift.operators import normalize as N
from crowdsift.sources import tables as TB


def test_sessions_match_a_plain_walk(spark, small_dir):
    times = defaultdict(list)
    for r in TB.campaign_records(spark, small_dir).where("user_id is not null").collect():
        times[r.user_id].append(r.created_at)
    expected = Counter()
    for user, stamps in times.items():
        session = []
        for t in sorted(stamps):
            if session and t - session[-1] > dt.timedelta(minutes=30):
                expected[user, session[0], session[-1], len(session)] += 1
                session = []
            session.append(t)
        expected[user, session[0], session[-1], len(session)] += 1
    rows = Q.volunteer_sessions(spark, small_dir).collect()
    assert Counter((r.user_id, r.session_start, r.session_end, r.classifications) for r in rows) == expected
    assert all(abs(r.duration_seconds - (r.session_end - r.session_start).total_seconds()) < 1e-6 for r in rows)


def test_session_over_midnight_and_exact_gap(spark):
    start = dt.datetime(2024, 5, 1, 23, 45)
    times = [start, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=60, microseconds=1)]
    rows = [record(i, "[]", created_at=t) for i, t in enumerate(times)]
    got = crowd.volunteer_sessions(records_df(spark, rows)).orderBy("session_start").collect()
    assert [r.classifications for r in got] == [2, 1]


def test_consensus_counts_first_answers_only(spark):
    answer = '[{"task":"T","value":%d}]'
    later = T0 + dt.timedelta(hours=1)
    rows = [
        record(1, answer % 0, user_id=1, subject_ids="5,5,6"),
        record(2, answer % 1, user_id=1, subject_ids="5", created_at=later),
        record(3, answer % 1, user_id=None, subject_ids="5"),
        record(4, answer % 1, user_id=None, subject_ids="5"),
        record(5, answer % 1, user_id=2, subject_ids=""),
        record(6, "broken", user_id=3, subject_ids="5"),
    ]
    got = crowd.subject_consensus(N.accepted(N.parse_records(records_df(spark, rows)), N.QUARANTINE)).collect()
    assert {(r.subject_id, r.value, r.votes, r.voters) for r in got} == {(5, 0, 1, 3), (5, 1, 2, 3), (6, 0, 1, 1)}


def _plain_survey_consensus(records, identifications):
    """Survey consensus by loops over collected records and survey answers."""
    said, reports = defaultdict(list), defaultdict(dict)
    for a in identifications:
        said[a.id, a.task].append(a)
    for r in sorted(records, key=lambda r: (r.created_at, r.id)):
        for subject in {int(s) for s in (r.subject_ids or "").split(",") if s}:
            for (id_, task), items in said.items():
                if id_ == r.id:
                    volunteer = ("user", r.user_id) if r.user_id is not None else ("record", r.id)
                    reports[r.workflow_id, subject, task].setdefault(volunteer, items)
    out = {}
    for key, by_volunteer in reports.items():
        votes, given = Counter(), defaultdict(Counter)
        for items in by_volunteer.values():
            votes.update({i.choice for i in items})
            for choice, question, answer in {(i.choice, q, a) for i in items for q, v in i.answers.items() for a in v}:
                given[choice][question, answer] += 1
        kept = math.ceil(median(len({i.choice for i in items}) for items in by_volunteer.values()))
        for rank, (choice, n) in enumerate(sorted(votes.items(), key=lambda v: (-v[1], v[0]))[:kept], 1):
            shares = defaultdict(dict)
            for (question, answer), count in given[choice].items():
                shares[question][answer] = count / n
            out[(*key, choice)] = (rank, n, len(by_volunteer), n / len(by_volunteer), dict(shares))
    return out


def test_survey_consensus_matches_plain_loops(spark, small_dir):
    records = TB.campaign_records(spark, small_dir)
    ok = N.accepted(N.parse_records(records), N.QUARANTINE)
    expected = _plain_survey_consensus(records.collect(), answers.survey_answers(ok).collect())
    got = Q.survey_consensus(spark, small_dir).collect()
    assert len(got) == len(expected) > 0
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == expected


def test_survey_consensus_keeps_the_median_number_of_species(spark):
    def seen(*choices):
        items = ('{"choice":"%s","answers":{"count":["1","1"]},"filters":{}}' % c for c in choices)
        return '[{"task":"S","value":[%s]}]' % ",".join(items)

    rows = [record(1, seen("B", "A"), user_id=1), record(2, seen("B"), user_id=2), record(3, seen("C"), user_id=2)]
    got = crowd.survey_consensus(N.accepted(N.parse_records(records_df(spark, rows)), N.QUARANTINE)).orderBy("rank").collect()
    assert [(r.choice, r.votes, r.reports, r.answers) for r in got] == [
        ("B", 2, 2, {"count": {"1": 1.0}}),
        ("A", 1, 2, {"count": {"1": 1.0}}),
    ]


def test_survey_answers_and_drawing_marks_keep_every_value_in_its_column(spark):
    survey = '{"task":"S","value":[{"choice":"LN","answers":{"n":"2"},"filters":{"coat":"tan"}}]}'
    mark = '{"task":"D","value":[{"tool":3,"frame":1,"details":[4,5],"x1":1.5,"y1":2.5}]}'
    ok = N.accepted(N.parse_records(records_df(spark, [record(9, f"[{survey},{mark}]")])), N.QUARANTINE)
    s, d = answers.survey_answers(ok).first().asDict(True), answers.drawing_marks(ok).first().asDict(True)
    keys = {"id": 9, "project_id": 1, "workflow_id": 10, "item_index": 0}
    assert s == keys | {"annotation_index": 0, "task": "S", "choice": "LN", "answers": {"n": ["2"]}, "filters": {"coat": "tan"}}
    assert d == keys | {
        "annotation_index": 1, "task": "D", "tool": 3, "frame": 1, "details": [4, 5], "marking": [{"x": 1.5, "y": 2.5}]
    }


def test_activity_adds_up(spark, small_dir):
    rows = Q.project_activity(spark, small_dir).collect()
    assert sum(r.accepted + r.rejected for r in rows) == TB.records(spark, small_dir).count()
    kinds = sum(r.single_choice + r.multiple_choice + r.survey + r.drawing for r in rows)
    assert kinds == Q.annotations_table(spark, small_dir).count()
