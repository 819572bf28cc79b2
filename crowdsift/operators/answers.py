"""Per-kind views of the flattened annotations: single and multiple choice answers, survey
identifications, drawing marks and their points.

Each view filters the parsed annotation rows of accepted records by kind *inside* the array and
explodes only what it keeps, so no row is produced just to be dropped. Positions come from the
payload itself: ``annotation_index`` is the place of the ``{task, value}`` object in the record's
annotations array and ``item_index`` the place of an item in its value array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift import schemas as S
from crowdsift.functions import payloads as P


def _rows_of_kind(ok: DataFrame, kind: str, *keep: str) -> DataFrame:
    return ok.select(
        *keep, F.explode(F.filter(F.col("rows"), lambda r: r["kind"] == F.lit(kind))).alias("r")
    )


def single_choice_answers(ok: DataFrame) -> DataFrame:
    """Annotations whose value is one number: the answer index, truncated toward zero."""
    return _rows_of_kind(ok, P.SINGLE, *S.KEYS).select(
        *S.KEYS,
        F.col("r.annotation_index").alias("annotation_index"),
        F.col("r.task").alias("task"),
        F.col("r.value").alias("value"),
    )


def multiple_choice_answers(ok: DataFrame) -> DataFrame:
    """Every number inside an annotation's value array, with its position in that array."""
    return _rows_of_kind(ok, P.MULTIPLE, *S.KEYS).select(
        *S.KEYS,
        F.col("r.annotation_index").alias("annotation_index"),
        F.col("r.item_index").alias("item_index"),
        F.col("r.task").alias("task"),
        F.col("r.value").alias("value"),
    )


def survey_answers(ok: DataFrame) -> DataFrame:
    """Every survey identification: choice code, answers per question and filters."""
    return _rows_of_kind(ok, P.SURVEY, *S.KEYS).select(
        *S.KEYS,
        F.col("r.annotation_index").alias("annotation_index"),
        F.col("r.item_index").alias("item_index"),
        F.col("r.task").alias("task"),
        F.col("r.choice").alias("choice"),
        F.col("r.answers").alias("answers"),
        F.col("r.filters").alias("filters"),
    )


def drawing_marks(ok: DataFrame) -> DataFrame:
    """Every drawing mark with its own tool and frame, detail answers and ordered points."""
    return _rows_of_kind(ok, P.DRAWING, *S.KEYS).select(
        *S.KEYS,
        F.col("r.annotation_index").alias("annotation_index"),
        F.col("r.item_index").alias("item_index"),
        F.col("r.task").alias("task"),
        F.col("r.tool").alias("tool"),
        F.col("r.frame").alias("frame"),
        F.col("r.details").alias("details"),
        F.transform("r.points", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("marking"),
    )


def drawing_points(ok: DataFrame) -> DataFrame:
    """Every point of every drawing mark: the x and y of one suffix, in point order."""
    marks = _rows_of_kind(ok, P.DRAWING, "id")
    return marks.select(
        "id",
        F.col("r.annotation_index").alias("annotation_index"),
        F.col("r.item_index").alias("item_index"),
        F.posexplode("r.points").alias("point_index", "p"),
    ).select(
        "id",
        "annotation_index",
        "item_index",
        "point_index",
        F.col("p.suffix").alias("suffix"),
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
    )
