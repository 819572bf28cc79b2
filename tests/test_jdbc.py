"""Database-side query text of the JDBC readers (no database is started in tests)."""

from __future__ import annotations

from crowdsift import schemas as S
from crowdsift.sources import jdbc


def test_classifications_subquery_selects_fifteen_columns_and_filters_at_the_source():
    q = jdbc.classifications_subquery("classifications", project_id=3)
    assert q.startswith("(SELECT ") and q.endswith(") AS cs")
    assert "WHERE project_id = 3" in q
    assert "array_to_string(subject_ids, ',') AS subject_ids" in q
    assert "metadata::TEXT AS metadata" in q and "annotations::TEXT AS annotations" in q
    listed = q[len("(SELECT "): q.index(" FROM ")]
    assert [c.split(" AS ")[-1].strip() for c in listed.split(", ")][:2] == ["id", "project_id"]
    assert len(listed.split(", ")) == len(S.RECORD_COLUMNS) + 1  # the subject id expression has a comma inside


def test_all_projects_have_no_filter_and_other_dialects_pass_expressions():
    q = jdbc.classifications_subquery("c", None, {"subject_ids": "subject_ids", "metadata": "metadata", "annotations": "annotations"})
    assert "WHERE" not in q and "subject_ids AS subject_ids" in q


def test_workflow_strings_join_primary_language_in_the_database():
    q = jdbc.workflow_strings_subquery()
    assert "wc.language = w.primary_language" in q and "wc.workflow_id = w.id" in q
    assert "w.id AS wid" in q and "wc.id AS content_id" in q
