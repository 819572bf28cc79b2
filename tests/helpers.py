"""Builders of small input rows for tests."""

from __future__ import annotations

import datetime as dt

from crowdsift import schemas as S

T0 = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)


def record(id_, annotations, metadata="{}", project_id=1, workflow_id=10, subject_ids="5", **over):
    """One raw classification row with defaults for the columns a test does not care about."""
    row = {
        "id": id_,
        "project_id": project_id,
        "user_id": 7,
        "workflow_id": workflow_id,
        "updated_at": T0,
        "created_at": T0,
        "user_group_id": None,
        "completed": True,
        "gold_standard": None,
        "expert_classifier": 0,
        "workflow_version": "1.2",
        "subject_ids": subject_ids,
        "metadata": metadata,
        "annotations": annotations,
        "user_ip": "192.0.2.1",
    }
    row.update(over)
    return tuple(row[c] for c in S.RECORD_COLUMNS)


def records_df(spark, rows):
    return spark.createDataFrame(rows, S.RECORDS)
