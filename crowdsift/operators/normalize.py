"""Normalisation of raw classification records into the classifications, metadata and annotations
tables, with validation and quarantine of records whose payloads break the rules.

Both payloads are parsed exactly once per record by :func:`parse_records`. The parsed values
leave that step through a one-row generator (``inline``), which Catalyst cannot see through:
filters on the outcome (accepted or rejected) stay above it instead of being pushed down with
a copy of the whole parse expression. The three tables and the quarantine are then plain
projections and one ``explode`` of the same parsed frame, so their ids always agree and no join
is needed to relate them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsift import schemas as S
from crowdsift.functions import payloads as P
from crowdsift.functions import text as X
from crowdsift.functions import usual_payloads as U
from crowdsift.functions import variant as V
from crowdsift.operators.sizing import spread_if_set

FAIL = "fail"
QUARANTINE = "quarantine"
ON_ERROR = (FAIL, QUARANTINE)


def project_filter(records: DataFrame, project_id: int | None) -> DataFrame:
    """Keep one project's rows (all rows when ``project_id`` is None).

    Applied to the raw rows before any parsing so that the predicate reaches the scan.
    """
    if project_id is None:
        return records
    return records.where(F.col("project_id") == F.lit(project_id).cast("bigint"))


def parse_records(records: DataFrame) -> DataFrame:
    """Raw records -> raw columns plus ``meta`` (struct), ``rows`` (annotation rows) and ``reason``.

    ``reason`` is null for accepted records and otherwise names the first rule broken.
    """
    raw = [F.col(c) for c in S.RECORD_COLUMNS]
    usual = spread_if_set(records).select(
        *raw, U.metadata(F.col("metadata")).alias("_um"), U.annotations(F.col("annotations")).alias("_ua")
    )
    raw += [F.col("_um"), F.col("_ua")]
    other_meta, other_annotations = F.col("_um").isNull(), F.col("_ua").isNull()
    parsed = usual.select(
        *raw,
        F.when(other_meta, V.parse(F.col("metadata"))).alias("_mv"),
        F.when(other_annotations, V.parse(F.col("annotations"))).alias("_av"),
    )
    shaped = parsed.select(
        *raw,
        F.col("_mv").isNull().alias("_mv_bad"),
        V.as_object(F.col("_mv")).alias("_mo"),
        F.col("_av").isNull().alias("_av_bad"),
        V.as_array(F.col("_av")).alias("_items"),
    )
    fielded = shaped.select(
        *raw,
        "_mv_bad",
        "_mo",
        P.annotations_root_error(F.col("annotations"), F.col("_av_bad"), F.col("_items")).alias("_ann_err"),
        *P.metadata_field_columns(F.col("_mo")),
        U.other_annotation_rows(F.col("annotations"), F.col("_items")).alias("_rows"),
    )
    fields = {f: F.col("_m_" + f) for f in S.METADATA_FIELDS}
    meta_error = (
        F.when(F.col("metadata").isNull(), F.lit("metadata is null"))
        .when(F.col("_mv_bad"), V.not_parsed(F.col("metadata"), "metadata"))
        .otherwise(P.metadata_error(F.col("_mo"), fields))
    )
    annotations_error = F.coalesce(F.col("_ann_err"), P.first_error(F.col("_rows")))
    checked = fielded.select(
        *raw,
        F.when(other_meta, P.metadata_value(fields)).alias("_meta"),
        "_rows",
        F.coalesce(F.when(other_meta, meta_error), F.when(other_annotations, annotations_error)).alias("_reason"),
    )
    # One-row generator: a barrier that keeps the parse in this projection only.
    read = checked.select(
        *[F.col(c) for c in S.RECORD_COLUMNS],
        F.inline(F.array(F.struct("_um", "_ua", "_meta", "_rows", F.col("_reason").alias("reason")))),
    )
    # Above it, so that a job which needs only the outcome or one payload doesn't shape the other.
    return read.select(
        *S.RECORD_COLUMNS,
        F.coalesce(U.metadata_value(F.col("_um")), F.col("_meta")).alias("meta"),
        F.coalesce(U.annotation_rows(F.col("_ua")), F.col("_rows")).alias("rows"),
        "reason",
    )


def accepted(parsed: DataFrame, on_error: str = FAIL) -> DataFrame:
    """Accepted parsed records. With ``fail`` the first rejected record fails the job."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    if on_error == QUARANTINE:
        return parsed.where(F.col("reason").isNull())
    return parsed.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(
                F.concat(F.lit("rejected classification "), F.col("id").cast("string"), F.lit(": "), F.col("reason"))
            )
        )
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Records whose payloads are rejected: their fifteen columns as read, plus ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*S.RECORD_COLUMNS, "reason")


def validation(parsed: DataFrame) -> DataFrame:
    """One row per record: ``id``, ``accepted``, ``reason``."""
    return parsed.select("id", F.col("reason").isNull().alias("accepted"), "reason")


def answered_tasks(rows: Column) -> Column:
    """Task of every flattened annotation, in order, repeats kept."""
    return F.transform(rows, lambda r: r["task"])


def classification_columns() -> list[Column]:
    """Columns of the classifications table, computed from a parsed record."""
    derived = {
        "subject_ids": X.split_subject_ids(F.col("subject_ids")),
        "answered_tasks": answered_tasks(F.col("rows")),
    }
    return [derived.get(c, F.col(c)).alias(c) for c in S.CLASSIFICATION_COLUMNS]


def classifications_table(ok: DataFrame) -> DataFrame:
    """One row per accepted record: plain columns, ``subject_ids`` as a list, ``answered_tasks``."""
    return ok.select(*classification_columns())


def metadata_table(ok: DataFrame, *more: Column) -> DataFrame:
    """One row per accepted record: keys plus the seven typed metadata fields, and ``more`` columns."""
    return ok.select(*S.KEYS, *[F.col("meta")[f].alias(f) for f in S.METADATA_FIELDS], *more)


def annotation_positions(ok: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per flattened annotation: ``keep`` columns, ``position`` (0-based) and ``row``."""
    return ok.select(*keep, F.posexplode(F.col("rows")).alias("position", "row"))


def annotations_table(ok: DataFrame, *more: Column) -> DataFrame:
    """One row per flattened annotation, in payload order, with ``more`` columns of its record; an
    empty payload gives no row."""
    rows = annotation_positions(ok, *S.KEYS, *more)
    others = [c for c in rows.columns if c not in (*S.KEYS, "position", "row")]
    return rows.select(*S.KEYS, P.annotation_struct(F.col("row")).alias("a"), *others).select(*S.KEYS, "a.*", *others)


class Normalized(NamedTuple):
    """The three tables of one normalisation run, plus the quarantined records."""

    classifications: DataFrame
    metadata: DataFrame
    annotations: DataFrame
    rejected: DataFrame
    parsed: DataFrame


def normalize(
    records: DataFrame,
    project_id: int | None = None,
    on_error: str = FAIL,
    persist: bool = False,
) -> Normalized:
    """Raw records (one project or all) -> the three tables over the same accepted records.

    The project filter is applied before parsing, so records of other projects are never
    checked. With ``persist`` the parsed frame is kept (memory, spilling to disk) so that
    writing several outputs parses each record once; call ``parsed.unpersist()`` afterwards.
    """
    parsed = parse_records(project_filter(records, project_id))
    if persist:
        # Only rejected records need their JSON text again; the kept frame is much smaller without it.
        texts = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("metadata", "annotations")}
        parsed = parsed.withColumns(texts).persist(StorageLevel.MEMORY_AND_DISK)
    ok = accepted(parsed, on_error)
    return Normalized(
        classifications=classifications_table(ok),
        metadata=metadata_table(ok),
        annotations=annotations_table(ok),
        rejected=rejected(parsed),
        parsed=parsed,
    )
