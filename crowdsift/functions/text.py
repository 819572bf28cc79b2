"""Text conversions: subject id lists, list and map rendering for CSV, label clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain base-10 integer: optional minus sign and ASCII digits, nothing else (\z: true end).
_PLAIN_INTEGER = r"^-?[0-9]+\z"

# Label clean-up: at the start of the text and after each line feed or form feed, a run of
# blanks and control characters (U+0000-U+0009, U+000B, U+000D-U+0020) followed by a pipe is
# removed together with the pipe; afterwards each line feed becomes one space.
LABEL_MARGIN_PATTERN = r"(^|[\n\f])[\x00-\x09\x0B\x0D-\x20]*\|"


def split_subject_ids(text: Column) -> Column:
    """Comma-joined ids -> ``array<bigint>``.

    Order and repeats are kept. Empty text gives an empty list, null gives null, and any piece
    that is not a plain base-10 integer in bigint range makes the whole list null.
    """
    pieces = F.split(text, ",", -1)
    valid = F.forall(pieces, lambda p: p.rlike(_PLAIN_INTEGER) & p.try_cast("bigint").isNotNull())
    return (
        F.when(text.isNull(), F.lit(None).cast("array<bigint>"))
        .when(text == F.lit(""), F.array().cast("array<bigint>"))
        .when(valid, F.transform(pieces, lambda p: p.cast("bigint")))
        .otherwise(F.lit(None).cast("array<bigint>"))
    )


def join_list(values: Column) -> Column:
    """Comma-joined text of a list; null stays null and an empty list gives empty text."""
    return F.array_join(F.transform(values, lambda v: v.cast("string")), ",")


def marking_text(points: Column) -> Column:
    """Points as ``[x,y]`` pairs joined by commas, numbers in round-trip form (``141.0``)."""
    return F.array_join(
        F.transform(
            points,
            lambda p: F.concat(F.lit("["), p["x"].cast("string"), F.lit(","), p["y"].cast("string"), F.lit("]")),
        ),
        ",",
    )


def sorted_json(map_col: Column) -> Column:
    """Compact JSON object text of a map with its keys sorted; null stays null."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(map_col))))


def clean_label(text: Column) -> Column:
    """Strip pipe margins (see :data:`LABEL_MARGIN_PATTERN`), then turn line feeds into spaces."""
    return F.translate(F.regexp_replace(text, LABEL_MARGIN_PATTERN, "$1"), "\n", " ")
