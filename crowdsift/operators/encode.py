"""Writing parsed classifications back to JSON: annotation arrays and whole stream messages.

The annotation writer covers all three kinds, in a form the annotation parser reads back to the
same rows in the same order: each flattened row becomes its own ``{task, value}`` object (a
single or multiple-choice answer as a number, a survey as an object, a drawing mark as a
one-item array whose points are renumbered ``x0``/``y0``, ``x1``/``y1``, ...). Messages carry the
fifteen names of a database row with times as whole epoch seconds, so replaying the database
through the message stream gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsift import schemas as S
from crowdsift.functions import payloads as P
from crowdsift.functions import text as X
from crowdsift.functions import times as TM


def _json_string(s: Column) -> Column:
    """JSON string literal of ``s`` (quoted and escaped)."""
    arr = F.to_json(F.array(s))
    return arr.substr(F.lit(2), F.length(arr) - F.lit(2))


def _number(c: Column) -> Column:
    return c.cast("string")


def _mark_json(r: Column) -> Column:
    coords = F.array_join(
        F.transform(
            r["points"],
            lambda p, i: F.concat(
                F.lit(',"x'), i.cast("string"), F.lit('":'), _number(p["x"]),
                F.lit(',"y'), i.cast("string"), F.lit('":'), _number(p["y"]),
            ),
        ),
        "",
    )
    return F.concat(
        F.lit('{"tool":'), _number(r["tool"]),
        F.lit(',"frame":'), _number(r["frame"]),
        F.lit(',"details":'), F.to_json(r["details"]),
        coords,
        F.lit("}"),
    )


def annotation_object_json(r: Column) -> Column:
    """One ``{task, value}`` JSON object that reads back to exactly the annotation row ``r``."""
    task = _json_string(r["task"])
    survey = F.to_json(
        F.struct(
            r["task"].alias("task"),
            F.struct(
                r["choice"].alias("choice"),
                r["answers"].alias("answers"),
                r["filters"].alias("filters"),
            ).alias("value"),
        )
    )
    return (
        F.when(r["kind"] == F.lit(P.SURVEY), survey)
        .when(r["kind"] == F.lit(P.DRAWING), F.concat(F.lit('{"task":'), task, F.lit(',"value":['), _mark_json(r), F.lit("]}")))
        .otherwise(F.concat(F.lit('{"task":'), task, F.lit(',"value":'), _number(r["value"]), F.lit("}")))
    )


def annotations_json(rows: Column) -> Column:
    """JSON array text for a record's annotation rows (``[]`` when there are none)."""
    return F.concat(F.lit("["), F.array_join(F.transform(rows, annotation_object_json), ","), F.lit("]"))


def records_to_json(ok: DataFrame) -> DataFrame:
    """One row per accepted record: ``id``, ``annotations_json``."""
    return ok.select("id", annotations_json(F.col("rows")).alias("annotations_json"))


def message_value(ok: DataFrame) -> Column:
    """The JSON message of an accepted parsed record (nulls written as JSON null)."""
    fields = []
    for c in S.CLASSIFICATION_COLUMNS:
        if c == "answered_tasks":
            continue
        if c in ("updated_at", "created_at"):
            fields.append(TM.epoch_seconds(F.col(c)).alias(c))
        elif c == "subject_ids":
            fields.append(X.split_subject_ids(F.col("subject_ids")).alias(c))
        else:
            fields.append(F.col(c).alias(c))
    fields.append(F.col("meta").alias("metadata"))
    fields.append(F.parse_json(annotations_json(F.col("rows"))).alias("annotations"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def records_to_messages(ok: DataFrame) -> DataFrame:
    """One message per accepted record: ``msg_key`` (the id in decimal) and ``value``."""
    return ok.select(F.col("id").cast("string").alias("msg_key"), message_value(ok).alias("value"))

