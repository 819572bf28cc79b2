"""Payloads of the usual form, read by the JSON reader with a fixed schema.

Taking a payload apart value by value (:mod:`crowdsift.functions.payloads`) works for every payload, but interprets
several steps for each coordinate of each mark. Nearly all payloads need none of that: one regular expression over the
text tells that every value has the type it should have, and a schema then reads all of them at once. What the
expressions do not describe (exponents, escapes, wide spacing, further keys) need not be wrong; it is left to the
general rules, which give the same result for payloads of the usual form.

A schema needs one type for each key, so annotations are rewritten before: ``value`` becomes ``value[``, ``value{`` or
``value[{``, after the brackets that its value opens with, and coordinates ``"x1": 5, "y1": 6`` become a list ``points``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift import schemas as S
from crowdsift.functions import payloads as P

# Numbers that an int or a double holds; a minus only before 1 to 9, as -0.0 is read as 0.0 elsewhere.
_INT = r"(?:0|-?[1-9][0-9]{0,8}+)"
_NUMBER = _INT + r"(?:\.[0-9]{1,9}+)?+"
_TEXT = r'"[^"\\\x00-\x1f]{0,1000}+"'
_KEY = r'"[\x20-\x7e&&[^"\\]]{0,100}+"'
# What follows an item of a list or object: a comma and the next item, or the end.
_NEXT = r"(?:, ?(?![\]}])|(?=[\]}]))"


def _items(item: str) -> str:
    return f"(?:(?:{item}){_NEXT})*+"


def _point(group: int) -> str:
    number = f"({_NUMBER})" if group == 0 else _NUMBER
    return rf'"x(0|[1-9][0-9]{{0,8}}+)": ?{number}, ?"y\{group or 1}": ?{number}(?:, ?"r\{group or 1}": ?{_NUMBER})?+'


_THREE_MARK_FIELDS = rf'(?:(?:"(?:tool|frame)": ?{_INT}|"details": ?\[{_items(_INT)}\]){_NEXT}){{3}}+'
_MARK = rf"\{{(?:{_THREE_MARK_FIELDS}{_items(_point(1))}|{_items(_point(2))}{_THREE_MARK_FIELDS})\}}"
_QUESTION = f'(?!"value"){_KEY}: ?'
_ANSWERS = _items(rf'{_QUESTION}(?:(?!"\[){_TEXT}|\[{_items(_TEXT)}\])')
_SURVEY_FIELD = rf'"choice": ?{_TEXT}|"answers": ?\{{{_ANSWERS}\}}|"filters": ?\{{{_items(_QUESTION + _TEXT)}\}}'
_SURVEY = rf"\{{(?:(?:{_SURVEY_FIELD}){_NEXT}){{3}}+\}}"


def _usual_annotations() -> str:
    # The mark's points refer to their groups by number, so the mark stands here once and first.
    value = rf"\[(?:(?=\{{){_items(f'{_MARK}|{_SURVEY}')}|{_items(_INT)})\]|{_NUMBER}|{_SURVEY}"
    return rf'^\[{_items(rf"""\{{"task": ?{_TEXT}, ?"value": ?(?:{value})\}}""")}\]\z'


_SIZES = rf"\{{{_items(f'{_KEY}: ?{_NUMBER}')}\}}"
_TEXT_FIELDS = "|".join(S.METADATA_TEXT_FIELDS)
_USUAL_METADATA = r"^\{" + _items(
    rf'"viewport": ?(?:{_SIZES}|null)|"subject_dimensions": ?(?:\[{_items(f"{_SIZES}|null")}\]|null)'
    rf'|(?!"(?:viewport|subject_dimensions)"){_KEY}: ?(?:{_TEXT}|null|(?<!"(?:{_TEXT_FIELDS})": ?)(?:true|false|{_INT}))'
) + r"\}\z"

_POINTS = T.ArrayType(T.StructType().add("n", T.IntegerType()).add("x", T.DoubleType()).add("y", T.DoubleType()))
_ITEM = (
    T.StructType()
    .add("choice", T.StringType())
    .add("answers", T.MapType(T.StringType(), T.StringType()))
    .add("filters", S.FILTERS)
    .add("tool", T.IntegerType())
    .add("frame", T.IntegerType())
    .add("details", T.ArrayType(T.IntegerType()))
    .add("points", _POINTS)
)
_ANNOTATIONS = T.ArrayType(
    T.StructType()
    .add("task", T.StringType())
    .add("value", T.DoubleType())
    .add("value[", T.ArrayType(T.IntegerType()))
    .add("value{", _ITEM)
    .add("value[{", T.ArrayType(_ITEM))
)

_SIZE_MAP = T.MapType(T.StringType(), T.DoubleType())
_METADATA = T.StructType().add("viewport", _SIZE_MAP).add("subject_dimensions", T.ArrayType(_SIZE_MAP))
for _name in S.METADATA_TEXT_FIELDS:
    _METADATA.add(_name, T.StringType())


def _distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def _keep_if(value: Column, test) -> Column:
    """``value``, computed once, or null when the test of it fails."""
    return F.get(F.filter(F.array(value), test), 0)


def _sorted_map(m: Column) -> Column:
    return F.map_from_entries(F.sort_array(F.map_entries(m)))


def annotations(text: Column) -> Column:
    """An annotations payload of the usual form by its schema; null for any other, also for repeated keys."""
    return P.built_once("usual_annotations", (text,), lambda: _annotations(text))


def _annotations(text: Column) -> Column:
    points = F.regexp_replace(text, F.lit(_point(0)), F.lit('{"n":$1,"x":$2,"y":$3}'))
    lists = F.regexp_replace(points, r'\{"n":[0-9][^}]*+\}(?:, ?\{"n":[0-9][^}]*+\})*+', '"points":[$0]')
    typed = F.regexp_replace(lists, r'"value": ?(?=(\[?)(\{?))', '"value$1$2":')
    survey = lambda i: _distinct(F.map_keys(i["answers"])) & _distinct(F.map_keys(i["filters"]))
    mark = lambda i: (
        i["tool"].isNotNull() & i["frame"].isNotNull() & i["details"].isNotNull()
        & (i["points"].isNull() | _distinct(i["points"]["n"]))
    )
    # Of three fields none is repeated when none is missing.
    whole = lambda i: F.coalesce(
        F.when(i["tool"].isNull(), i["choice"].isNotNull() & survey(i)).otherwise(mark(i)), F.lit(False)
    )
    read = _keep_if(
        F.from_json(typed, _ANNOTATIONS),
        lambda a: F.forall(
            a, lambda e: (e["value{"].isNull() | whole(e["value{"])) & (e["value[{"].isNull() | F.forall(e["value[{"], whole))
        ),
    )
    return F.when(text.rlike(_usual_annotations()), read)


def _item_row(ai: Column, ii: Column, task: Column, item: Column) -> Column:
    texts = F.transform_values(
        _sorted_map(item["answers"]),
        lambda k, a: F.when(a.startswith("["), F.from_json(a, "array<string>")).otherwise(F.array(a)),
    )
    points = F.sort_array(F.coalesce(item["points"], F.array().cast(_POINTS)))
    return F.when(
        item["tool"].isNull(),
        P.row(ai, ii, P.SURVEY, task, choice=item["choice"], answers=texts, filters=_sorted_map(item["filters"])),
    ).otherwise(
        P.row(
            ai, ii, P.DRAWING, task,
            points=points.cast(T.ArrayType(S.SUFFIXED_POINT)),
            frame=item["frame"],
            tool=item["tool"],
            details=item["details"],
        )
    )


def annotation_rows(read: Column) -> Column:
    """What :func:`annotations` read -> ``array<ROW>`` in payload order."""
    return P.built_once("usual_annotation_rows", (read,), lambda: _annotation_rows(read))


def _annotation_rows(read: Column) -> Column:
    return F.flatten(F.transform(read, _rows))


def _rows(e: Column, ai: Column) -> Column:
    return (
        F.when(e["value"].isNotNull(), F.array(P.row(ai, None, P.SINGLE, e["task"], value=e["value"])))
        .when(e["value[{"].isNotNull(), F.transform(e["value[{"], lambda i, ii: _item_row(ai, ii, e["task"], i)))
        .when(e["value["].isNotNull(), F.transform(e["value["], lambda v, ii: P.row(ai, ii, P.MULTIPLE, e["task"], value=v)))
        .otherwise(F.array(_item_row(ai, F.lit(0), e["task"], e["value{"])))
    )


def other_annotation_rows(text: Column, items: Column) -> Column:
    """Rows of a payload that :func:`annotations` left, also given as ``array<variant>``: those of its annotations that
    have the usual form by themselves are read by the schema, only the others by the general rules."""
    return P.built_once("other_annotation_rows", (text, items), lambda: _other_annotation_rows(text, items))


def _other_annotation_rows(text: Column, items: Column) -> Column:
    # Without a backslash no text value holds a quote, so none looks like an annotation.
    texts = F.from_json(F.when(items.isNotNull() & ~text.contains("\\"), text), "array<string>")
    parts = F.zip_with(
        items,
        F.coalesce(texts, F.array().cast("array<string>")),
        lambda e, t: F.struct(
            e.alias("e"), F.get(_annotations(F.concat(F.lit("["), t, F.lit("]"))), 0).alias("usual")
        ),
    )
    return F.flatten(
        F.transform(
            parts,
            lambda p, ai: F.when(p["usual"].isNotNull(), _rows(p["usual"], ai)).otherwise(P.item_rows(p["e"], ai)),
        )
    )


def metadata(text: Column) -> Column:
    """A metadata payload of the usual form by its schema; null for any other, also for repeated keys."""
    return P.built_once("usual_metadata", (text,), lambda: _metadata(text))


def _metadata(text: Column) -> Column:
    distinct = lambda m: m.isNull() | _distinct(F.map_keys(m))
    read = _keep_if(
        F.from_json(text, _METADATA),
        lambda m: distinct(m["viewport"])
        & (m["subject_dimensions"].isNull() | F.forall(m["subject_dimensions"], distinct)),
    )
    return F.when(text.rlike(_USUAL_METADATA) & _distinct(F.json_object_keys(text)), read)


def metadata_value(read: Column) -> Column:
    """What :func:`metadata` read as :data:`crowdsift.schemas.METADATA`, keys of maps in order and sizes truncated."""
    in_order = {
        "viewport": _sorted_map(read["viewport"]),
        "subject_dimensions": F.transform(read["subject_dimensions"], _sorted_map),
    }
    value = F.struct(*[in_order.get(f, read[f]).alias(f) for f in S.METADATA_FIELDS])
    return F.when(read.isNotNull(), value.cast(S.METADATA))
