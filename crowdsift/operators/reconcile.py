"""What the database and the message stream hold differently, classification by classification.

Each side is reduced to one slim row per classification before they meet: the plain columns, and digests of
the metadata and of the annotations. So the join never moves payloads, however long they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsift import schemas as S
from crowdsift.functions import payloads as P
from crowdsift.functions import times as TM
from crowdsift.operators import normalize as N
from crowdsift.streaming import parse as SP

COMPARED = sorted({*S.CLASSIFICATION_COLUMNS, "metadata", "annotations"} - {"id", "answered_tasks"})


def _digest(value: Column) -> Column:
    """SHA-256 of a value without maps; null fields differ from empty ones."""
    return F.sha2(F.to_json(F.struct(value.alias("value"))), 256)


def _entries(of: Column) -> Column:
    """A map as a list of its entries in the order of their keys."""
    return F.array_sort(F.map_entries(of))


def _metadata_digest(meta: Column) -> Column:
    fields = {name: meta[name] for name in S.METADATA_FIELDS}
    fields["viewport"] = _entries(meta["viewport"])
    fields["subject_dimensions"] = F.transform(meta["subject_dimensions"], _entries)
    return _digest(F.struct(*(value.alias(name) for name, value in fields.items())))


def _annotations_digest(rows: Column) -> Column:
    def plain(row: Column) -> Column:
        a = P.annotation_struct(row)
        fields = {name: a[name] for name in S.ANNOTATION_FIELDS}
        fields["answers"], fields["filters"] = _entries(a["answers"]), _entries(a["filters"])
        # Adding 0 turns -0.0 into 0.0, which is equal but written differently.
        fields["marking"] = F.transform(a["marking"], lambda p: F.struct((p["x"] + 0.0).alias("x"), (p["y"] + 0.0).alias("y")))
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return _digest(F.transform(rows, plain))


def _digests() -> list[Column]:
    return [_metadata_digest(F.col("meta")).alias("metadata"), _annotations_digest(F.col("rows")).alias("annotations")]


def database_side(ok: DataFrame) -> DataFrame:
    """``id`` and ``held``, what the database holds about each accepted record."""
    rows = ok.select(*N.classification_columns(), *_digests())
    return rows.select("id", F.struct(*COMPARED).alias("held"))


def stream_side(ok: DataFrame) -> DataFrame:
    """``id`` and ``held``, what the last version among accepted messages holds."""
    position = ["msg_time", "kafka_partition", "kafka_offset"]
    rows = ok.select(*SP.classification_columns(), *position, *_digests())
    last = F.max_by(F.struct(*COMPARED), F.struct("updated_at", *position))
    return rows.groupBy("id").agg(last.alias("held"))


def differences(database: DataFrame, stream: DataFrame) -> DataFrame:
    """One row per classification that only one side has or that they hold differently.

    ``fields`` names what differs, in alphabetical order. Messages carry whole seconds, so database times
    are compared rounded down. Two nulls are equal, and null differs from empty.
    """
    d, s = F.col("database"), F.col("stream")

    def differs(name: str) -> Column:
        held = d[name]
        if name in ("created_at", "updated_at"):
            held = TM.from_epoch_seconds(TM.epoch_seconds(held))
        return F.when(~held.eqNullSafe(s[name]), F.lit(name))

    both = database.withColumnRenamed("held", "database").join(stream.withColumnRenamed("held", "stream"), "id", "full")
    status = F.when(s.isNull(), "only_database").when(d.isNull(), "only_stream").otherwise("differs")
    fields = F.when(d.isNotNull() & s.isNotNull(), F.array_compact(F.array(*map(differs, COMPARED))))
    compared = both.select(
        "id",
        status.alias("status"),
        d["updated_at"].alias("database_updated_at"),
        s["updated_at"].alias("stream_updated_at"),
        fields.alias("fields"),
    )
    return compared.where("fields is null or size(fields) > 0")
