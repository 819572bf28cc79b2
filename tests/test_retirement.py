"""Subject retirement equals a plain count, whatever the order of arrival, through stops and replays."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from crowdsift.streaming import retirement as SR


def plain(records, limit):
    """Retired subjects by loops over collected records."""
    seen = defaultdict(dict)
    for r in records:
        for subject in {int(s) for s in (r.subject_ids or "").split(",") if s}:
            by = seen[r.workflow_id, subject]
            volunteer = ("user", r.user_id) if r.user_id is not None else ("record", r.id)
            by[volunteer] = min(by.get(volunteer, r.created_at), r.created_at)
    return {(*key, len(by), sorted(by.values())[limit - 1]) for key, by in seen.items() if len(by) >= limit}


def test_nothing_landed_yet(spark, tmp_folder):
    assert SR.retired_subjects(spark, os.path.join(tmp_folder, "none")).collect() == []
