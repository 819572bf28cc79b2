"""The boundary set against plain lists, and the fill-in-the-middle transformation against plain Python."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdsift.llm import boundaries, fill_in_middle

ROWS = "doc_id long, text string, cut int, form string, n long"


@pytest.mark.parametrize(
    ("kind", "offsets"),
    [
        (boundaries.ArrayContainer, range(3, 60_000, 17)),
        (boundaries.BitmapContainer, range(1, 65_536, 3)),
        (boundaries.RunContainer, [*range(10, 9000), *range(20_000, 60_000)]),
    ],
)
def test_every_container_selects_like_a_list(kind, offsets):
    # The same offsets in two chunks that are not neighbours.
    both = np.concatenate([np.array(offsets), np.array(offsets) + 5 * boundaries.CHUNK])
    held = boundaries.BoundarySet.of(both)
    assert [type(c) for c in held.containers] == [kind, kind] and len(held) == len(both)
    assert [held.select(k) for k in range(0, len(both), 31)] == both[::31].tolist()
    assert held.select(len(both) - 1) == both[-1]


def test_empty_set_and_places_outside():
    assert len(boundaries.BoundarySet.of(np.zeros(0, np.int64))) == 0
    for k in (-1, 1):
        with pytest.raises(IndexError):
            boundaries.BoundarySet.of(np.array([4])).select(k)


@settings(deadline=None)
@given(st.sets(st.integers(0, 300_000), min_size=1, max_size=200), st.integers(0, 70_000))
def test_any_offsets(offsets, run):
    ordered = np.array(sorted(offsets | set(range(min(offsets), min(offsets) + run))))
    held = boundaries.BoundarySet.of(ordered)
    assert [held.select(k) for k in range(0, len(ordered), 1 + len(ordered) // 50)] == ordered[:: 1 + len(ordered) // 50].tolist()


def plain(doc_id, text, percent=100, suffix_first=50):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


TEXTS = [
    None, "", "\n", "one line", "a\nb\nc\n", "\n\n\n", "é\U0001f600\nß\r\nx", "<\n<S\nP>\n", "holds <M> itself\nx", "a\nb\nc\n",
    "\n" * 70_000, "ab\n" * 30_000, "long line " * 9000 + "\nend",
]


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (40, 0)])
def test_transformed_matches_plain_python_and_restores(spark, percent, suffix_first):
    ids = [*range(5 * len(TEXTS)), None]
    rows = [(i, TEXTS[(i or 0) % len(TEXTS)], 1, "x", 2) for i in ids]
    docs = spark.createDataFrame(rows, ROWS)
    found = fill_in_middle.transformed(docs, 7, percent, suffix_first)
    got = found.select("*", fill_in_middle.restored(found.output, found.form).alias("back")).collect()
    expected = {i: plain(i, text or "", percent, suffix_first) for i, text, *_ in rows}
    assert {r.doc_id: tuple(r)[1:6] for r in got} == expected and len(got) == len(rows)
    assert all(r.back == (TEXTS[(r.doc_id or 0) % len(TEXTS)] or "") for r in got)
    assert fill_in_middle.transformed(docs.limit(0)).collect() == []
