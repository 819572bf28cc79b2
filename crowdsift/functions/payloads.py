"""Validation and flattening of the two JSON payloads of a classification, as column expressions.

*metadata* is a JSON object of browser facts; *annotations* is a JSON array of
``{"task": key, "value": ...}`` objects whose ``value`` is polymorphic:

* a number: a single-choice answer (truncated toward zero to an int);
* an object with a ``choice`` key: one survey identification;
* an array whose items are numbers (multiple-choice answers), survey objects (with ``choice``)
  or drawing marks (any other object). An empty array gives nothing.

Everything is built from native expressions (``try_parse_json`` + typed variant casts + higher
order functions), so the work stays inside the JVM and parallelises with the data. Each
flattened annotation is an *annotation row* struct (:data:`ROW`) that also remembers where it
came from and carries an ``error`` text when its part of the payload breaks a rule; a record is
accepted only when none of its rows has an error.

Drawing marks hold their points as ``x<suffix>`` / ``y<suffix>`` keys. The suffix of a key is its
trailing run of ASCII digits, or its last character when it ends in no digit. Every suffix
found among the mark's keys (other than ``tool``, ``frame`` and ``details``) must have both an
``x`` and a ``y`` number; other keys of the group (``r1`` next to ``x1``, ``y1``) are ignored.
Points are ordered by suffix length, then suffix text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift import schemas as S
from crowdsift.functions import variant as V

ROW = T.StructType([
    T.StructField("annotation_index", T.IntegerType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("choice", T.StringType()),
    T.StructField("answers", S.ANSWERS),
    T.StructField("filters", S.FILTERS),
    T.StructField("points", T.ArrayType(S.SUFFIXED_POINT)),
    T.StructField("frame", T.IntegerType()),
    T.StructField("tool", T.IntegerType()),
    T.StructField("details", T.ArrayType(T.IntegerType())),
    T.StructField("error", T.StringType()),
])

# Kinds of annotation rows.
SINGLE = "single"      # a lone number as the value
MULTIPLE = "multiple"  # a number inside a value array
SURVEY = "survey"
DRAWING = "drawing"
ERROR = "error"

# Keys of a drawing mark that are not point coordinates.
MARK_FIELDS = ["tool", "frame", "details"]

# JSON text of a whole number that surely fits an int, and of the usual drawing mark: whole numbers as its
# fields, and only coordinates without exponent beside them. Variants write their keys in order.
_SMALL_INTEGER = r"^-?[0-9]{1,9}\z"
_PLAIN_MARK = (
    r'^\{"details":\[(?:-?[0-9]{1,9}(?:,-?[0-9]{1,9})*+)?\],"frame":-?[0-9]{1,9},'
    r'(?:"r[0-9]+":-?[0-9.]{1,40},)*+"tool":-?[0-9]{1,9}(?:,"[xy][0-9]+":-?[0-9.]{1,40})*+\}\z'
)


_BUILT: dict[tuple, tuple[object, Column]] = {}


def built_once(key: str, inputs: tuple[Column, ...], build: Callable[[], Column]) -> Column:
    """Build a large expression once per SparkContext and input columns, then reuse it.

    Columns are immutable, unresolved expressions, so the same object can serve any number of
    DataFrames; building the annotation expression node by node over py4j costs more than a
    second. The cached context is compared by identity, so a new context rebuilds.
    """
    session = SparkSession.getActiveSession()
    if session is None:
        return build()
    sc = session.sparkContext
    cache_key = (key, tuple(str(c) for c in inputs))
    hit = _BUILT.get(cache_key)
    if hit is None or hit[0] is not sc:
        hit = (sc, build())
        _BUILT[cache_key] = hit
    return hit[1]


def row(ai: Column, ii: Column | None, kind: str, task: Column | None, **fields: Column) -> Column:
    """One annotation row with every field of :data:`ROW`, unset fields null."""
    given = {
        "annotation_index": ai,
        "item_index": ii,
        "kind": F.lit(kind),
        "task": task,
        **fields,
    }
    cols = []
    for f in ROW.fields:
        c = given.get(f.name)
        c = F.lit(None).cast(f.dataType) if c is None else c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return F.struct(*cols)


def _located(ai: Column, ii: Column | None, message: Column) -> Column:
    if ii is None:
        return F.format_string("annotation %d: %s", ai, message)
    return F.format_string("annotation %d item %d: %s", ai, ii, message)


def _error_row(ai: Column, ii: Column | None, task: Column | None, message: str) -> Column:
    return row(ai, ii, ERROR, task, error=_located(ai, ii, F.lit(message)))


def point_suffix(key: Column) -> Column:
    """Trailing run of digits of a key, or its last character when it ends in no digit."""
    stem = F.length(F.rtrim(key, F.lit("0123456789")))
    return F.when(stem < F.length(key), F.substring(key, stem + 1, F.length(key))).otherwise(F.right(key, F.lit(1)))


def _survey_row(ai: Column, ii: Column, task: Column, obj: Column) -> Column:
    choice = V.field(obj, "choice")
    answers = V.as_object(V.field(obj, "answers"))
    filters = V.as_object(V.field(obj, "filters"))
    answers_ok = F.coalesce(
        F.forall(
            F.map_values(answers),
            lambda a: V.is_text(a)
            | F.coalesce(F.forall(V.as_array(a), lambda s: V.is_text(s)), F.lit(False)),
        ),
        F.lit(False),
    )
    filters_ok = F.coalesce(F.forall(F.map_values(filters), lambda f: V.is_text(f)), F.lit(False))
    problem = (
        F.when(~V.is_text(choice), F.lit("survey choice must be text"))
        .when(answers.isNull(), F.lit("survey answers must be an object"))
        .when(filters.isNull(), F.lit("survey filters must be an object"))
        .when(~answers_ok, F.lit("survey answers must be text or lists of text"))
        .when(~filters_ok, F.lit("survey filters must be text"))
    )
    return row(
        ai, ii, SURVEY, task,
        choice=V.text(choice),
        answers=F.transform_values(
            answers,
            lambda k, a: F.when(V.is_text(a), F.array(V.text(a))).otherwise(
                F.transform(V.as_array(a), lambda s: V.text(s))
            ),
        ),
        filters=F.transform_values(filters, lambda k, f: V.text(f)),
        error=F.when(problem.isNotNull(), _located(ai, ii, problem)),
    )


def _coordinates(mark: Column) -> Column:
    """The coordinate entries of a mark, ordered by suffix length, then suffix text.

    Result: ``array<struct<n, s, is_x, is_y, d>>`` (suffix length and text, whether the key is
    ``x<s>`` / ``y<s>``, and the value as a double, null when it is not a finite number).
    """
    entries = F.filter(F.map_entries(mark), lambda e: ~e["key"].isin(*MARK_FIELDS))
    tagged = F.transform(
        entries,
        lambda e: F.struct(e["key"].alias("k"), point_suffix(e["key"]).alias("s"), F.to_json(e["value"]).alias("json")),
    )
    return F.sort_array(
        F.transform(
            tagged,
            lambda t: F.struct(
                F.length(t["s"]).alias("n"),
                t["s"].alias("s"),
                (t["k"] == F.concat(F.lit("x"), t["s"])).alias("is_x"),
                (t["k"] == F.concat(F.lit("y"), t["s"])).alias("is_y"),
                V.json_to_double(t["json"]).alias("d"),
            ),
        )
    )


def _mark_points(coords: Column) -> Column:
    """``struct<xs, ys, groups>``: sorted x and y coordinates and the number of suffix groups.

    ``coords`` is the mark's :func:`_coordinates`, computed once beforehand (higher-order
    functions do not share common subexpressions). Keys of a map are distinct, so every group
    has at most one ``x`` and one ``y``. When both lists are as long as the number of groups,
    each group has both and the two sorted lists line up index by index: pairing them needs no
    key lookups.
    """
    return F.struct(
        F.filter(coords, lambda c: c["is_x"]).alias("xs"),
        F.filter(coords, lambda c: c["is_y"]).alias("ys"),
        F.size(F.array_distinct(coords["s"])).alias("groups"),
    )


def _drawing_row(ai: Column, ii: Column, task: Column, mark: Column, pts: Column) -> Column:
    tool = V.field(mark, "tool")
    frame = V.field(mark, "frame")
    details = V.as_array(V.field(mark, "details"))
    details_ok = F.coalesce(F.forall(details, lambda d: V.is_integer(d)), F.lit(False))
    xs, ys = pts["xs"], pts["ys"]
    points_ok = (
        (F.size(xs) == pts["groups"])
        & (F.size(ys) == pts["groups"])
        & (xs["s"] == ys["s"])
        & F.forall(xs, lambda c: (c["n"] > 0) & c["d"].isNotNull())
        & F.forall(ys, lambda c: c["d"].isNotNull())
    )
    problem = (
        F.when(~V.is_integer(tool), F.lit("drawing tool must be an integer"))
        .when(~V.is_integer(frame), F.lit("drawing frame must be an integer"))
        .when(~details_ok, F.lit("drawing details must be a list of integers"))
        .when(~points_ok, F.lit("drawing points need a numeric x and y for every suffix"))
    )
    return row(
        ai, ii, DRAWING, task,
        points=F.zip_with(
            xs, ys, lambda a, b: F.struct(a["s"].alias("suffix"), a["d"].alias("x"), b["d"].alias("y"))
        ),
        frame=V.truncated_int(frame),
        tool=V.truncated_int(tool),
        details=F.transform(details, lambda d: V.truncated_int(d)),
        error=F.when(problem.isNotNull(), _located(ai, ii, problem)),
    )


def _any_item_row(ai: Column, task: Column, item: Column) -> Column:
    """The row of a value array's item (``struct<ii, x>``), whatever it is."""
    objects = F.transform(
        F.array(item),
        lambda s: F.struct(s["ii"].alias("ii"), s["x"].alias("x"), V.as_object(s["x"]).alias("xo")),
    )
    kinds = F.transform(
        objects,
        lambda s: F.struct(
            s["ii"].alias("ii"),
            s["x"].alias("x"),
            s["xo"].alias("xo"),
            F.coalesce(F.map_contains_key(s["xo"], F.lit("choice")), F.lit(False)).alias("survey"),
        ),
    )
    coordinates = F.transform(
        kinds,
        lambda s: F.struct(
            s["ii"].alias("ii"),
            s["x"].alias("x"),
            s["xo"].alias("xo"),
            s["survey"].alias("survey"),
            F.when(s["xo"].isNotNull() & ~s["survey"], _coordinates(s["xo"])).alias("coords"),
        ),
    )
    staged = F.transform(
        coordinates,
        lambda s: F.struct(
            s["ii"].alias("ii"),
            s["x"].alias("x"),
            s["xo"].alias("xo"),
            s["survey"].alias("survey"),
            F.when(s["coords"].isNotNull(), _mark_points(s["coords"])).alias("pts"),
        ),
    )
    rows = F.transform(
        staged,
        lambda s: F.when(s["survey"], _survey_row(ai, s["ii"], task, s["xo"]))
        .when(s["xo"].isNotNull(), _drawing_row(ai, s["ii"], task, s["xo"], s["pts"]))
        .when(V.is_int_number(s["x"]), row(ai, s["ii"], MULTIPLE, task, value=V.truncated_int(s["x"])))
        .when(V.is_number(s["x"]), _error_row(ai, s["ii"], task, "number outside int range"))
        .otherwise(
            _error_row(ai, s["ii"], task, "array items must be numbers, survey objects or drawing marks")
        ),
    )
    return F.get(rows, 0)


def _plain_points(json: Column) -> Column:
    """``struct<xs, ys, rs, x, y>``: suffixes and values of a plain mark's coordinates, by suffix text."""
    suffixes = lambda letter: F.regexp_extract_all(json, F.lit(f'"{letter}([0-9]+)"'), F.lit(1))
    values = lambda letter: F.regexp_extract_all(json, F.lit(f'"{letter}[0-9]+":([^,}}]+)'), F.lit(1)).cast("array<double>")
    return F.struct(
        suffixes("x").alias("xs"),
        suffixes("y").alias("ys"),
        suffixes("r").alias("rs"),
        values("x").alias("x"),
        values("y").alias("y"),
    )


def _plain_drawing_row(ai: Column, ii: Column, task: Column, json: Column, pts: Column) -> Column:
    part = lambda pattern: F.regexp_extract(json, pattern, 1)
    details = part(r'"details":\[([^\]]*)')
    points = F.arrays_zip(pts["xs"], pts["x"], pts["y"]).cast(T.ArrayType(S.SUFFIXED_POINT))
    by_length = F.transform(
        F.sort_array(F.transform(points, lambda p: F.struct(F.length(p["suffix"]).alias("n"), p.alias("p")))),
        lambda s: s["p"],
    )
    return row(
        ai, ii, DRAWING, task,
        points=F.when(json.rlike('"x[0-9]{2}'), by_length).otherwise(points),
        frame=part('"frame":([^,]+)').cast("int"),
        tool=part('"tool":([^,}]+)').cast("int"),
        details=F.when(details == "", F.array().cast("array<int>")).otherwise(F.split(details, ",").cast("array<int>")),
    )


def _array_item_rows(ai: Column, task: Column, items: Column) -> Column:
    """Rows of a value array. Small whole numbers and marks of the plain form are read from their JSON text,
    which takes far fewer steps than going through their values one by one; the rest by the general rules."""
    texts = F.transform(items, lambda x, j: F.struct(j.alias("ii"), x.alias("x"), F.to_json(x).alias("json")))
    staged = F.transform(
        texts,
        lambda s: F.struct(
            s["ii"].alias("ii"),
            s["x"].alias("x"),
            s["json"].alias("json"),
            F.when(s["json"].rlike(_PLAIN_MARK), _plain_points(s["json"])).alias("pts"),
        ),
    )
    paired = lambda pts: (pts["xs"] == pts["ys"]) & (F.size(F.array_except(pts["rs"], pts["xs"])) == 0)
    return F.transform(
        staged,
        lambda s: F.when(paired(s["pts"]), _plain_drawing_row(ai, s["ii"], task, s["json"], s["pts"]))
        .when(s["json"].rlike(_SMALL_INTEGER), row(ai, s["ii"], MULTIPLE, task, value=s["json"].cast("int")))
        .otherwise(_any_item_row(ai, task, s)),
    )


def _lone_value_row(ai: Column, task: Column, value: Column) -> Column:
    """The row of an annotation whose value is no array."""
    obj = V.as_object(value)
    return (
        F.when(value.isNull(), _error_row(ai, None, task, "value is missing"))
        .when(
            obj.isNotNull(),
            F.when(F.map_contains_key(obj, F.lit("choice")), _survey_row(ai, F.lit(0), task, obj)).otherwise(
                _error_row(ai, None, task, "an object value without choice must be inside an array")
            ),
        )
        .when(V.is_int_number(value), row(ai, None, SINGLE, task, value=V.truncated_int(value)))
        .when(V.is_number(value), _error_row(ai, None, task, "number outside int range"))
        .otherwise(_error_row(ai, None, task, "value must be a number, a survey object or an array"))
    )


def _item_rows(t: Column) -> Column:
    ai, task, value = t["ai"], t["task"], V.at(t["e"], "value")
    json = F.to_json(value)
    return (
        F.when(task.isNotNull() & t["arr"].isNotNull(), _array_item_rows(ai, task, t["arr"]))
        .when(
            task.isNotNull() & json.rlike(_SMALL_INTEGER),
            F.array(row(ai, None, SINGLE, task, value=json.cast("int"))),
        )
        .when(V.as_object(t["e"]).isNull(), F.array(_error_row(ai, None, None, "is not an object")))
        .when(task.isNull(), F.array(_error_row(ai, None, None, "task must be text")))
        .otherwise(F.array(_lone_value_row(ai, task, value)))
    )


def annotation_rows(items: Column) -> Column:
    """``array<variant>`` of annotation objects -> ``array<ROW>`` in payload order."""
    return built_once("annotation_rows", (items,), lambda: _annotation_rows(items))


def _annotation_rows(items: Column) -> Column:
    return F.flatten(F.transform(items, item_rows))


def item_rows(e: Column, i: Column) -> Column:
    """Rows of the annotation ``e``, a variant, at place ``i`` of its payload."""
    typed = F.struct(
        i.alias("ai"),
        F.when(V.is_text(V.at(e, "task")), V.at(e, "task", "string")).alias("task"),
        V.at(e, "value", "array<variant>").alias("arr"),
        e.alias("e"),
    )
    return F.get(F.transform(F.array(typed), _item_rows), 0)


def first_error(rows: Column) -> Column:
    """Error text of the first failing annotation row, or null when all rows are valid."""
    return built_once("first_error", (rows,), lambda: F.get(F.filter(rows, lambda r: r["error"].isNotNull()), 0)["error"])


def annotations_root_error(text: Column, malformed: Column, items: Column, name: str = "annotations") -> Column:
    """Why an annotations payload cannot be read as an array; null when it can."""
    return (
        F.when(text.isNull(), F.lit(f"{name} is null"))
        .when(malformed, V.not_parsed(text, name))
        .when(items.isNull(), F.lit(f"{name} is not a JSON array"))
    )


def annotation_struct(row: Column) -> Column:
    """Public annotation fields (:data:`crowdsift.schemas.ANNOTATION`) of an annotation row."""
    return F.struct(
        row["task"].alias("task"),
        row["value"].alias("value"),
        row["choice"].alias("choice"),
        row["answers"].alias("answers"),
        row["filters"].alias("filters"),
        F.transform(row["points"], lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("marking"),
        row["frame"].alias("frame"),
        row["tool"].alias("tool"),
        row["details"].alias("details"),
    )


# ---------------------------------------------------------------------------------------------
# metadata


def metadata_field_columns(obj: Column, prefix: str = "_m_") -> list[Column]:
    """The seven metadata fields of a ``map<string,variant>`` as variant columns."""
    return [V.field(obj, f).alias(prefix + f) for f in S.METADATA_FIELDS]


def _int_object_ok(v: Column) -> Column:
    return F.coalesce(F.forall(F.map_values(V.as_object(v)), lambda x: V.is_int_number(x)), F.lit(False))


def metadata_error(obj: Column, fields: dict[str, Column], name: str = "metadata") -> Column:
    """Why a metadata object breaks a rule; null when it is acceptable.

    ``obj`` is the payload as an object (null when it is not one), ``fields`` the variant value
    of each of the seven fields.
    """
    inputs = (obj, *[fields[f] for f in S.METADATA_FIELDS])
    return built_once("metadata_error:" + name, inputs, lambda: _metadata_error(obj, fields, name))


def _metadata_error(obj: Column, fields: dict[str, Column], name: str) -> Column:
    viewport = fields["viewport"]
    dims = fields["subject_dimensions"]
    expr = F.when(obj.isNull(), F.lit(f"{name} is not a JSON object")).when(
        ~(V.is_absent(viewport) | _int_object_ok(viewport)),
        F.lit(f"{name} viewport must be an object of numbers in int range"),
    )
    for f in S.METADATA_TEXT_FIELDS:
        expr = expr.when(~(V.is_absent(fields[f]) | V.is_text(fields[f])), F.lit(f"{name} {f} must be text"))
    dims_ok = F.coalesce(
        F.forall(V.as_array(dims), lambda e: F.is_variant_null(e) | _int_object_ok(e)), F.lit(False)
    )
    return expr.when(
        ~(V.is_absent(dims) | dims_ok),
        F.lit(f"{name} subject_dimensions must be a list of nulls or objects of numbers"),
    )


def metadata_value(fields: dict[str, Column]) -> Column:
    """Typed metadata struct (:data:`crowdsift.schemas.METADATA`) from the field variants."""
    inputs = tuple(fields[f] for f in S.METADATA_FIELDS)
    return built_once("metadata_value", inputs, lambda: _metadata_value(fields))


def _metadata_value(fields: dict[str, Column]) -> Column:
    out = [
        F.transform_values(V.as_object(fields["viewport"]), lambda k, x: V.truncated_int(x)).alias("viewport")
    ]
    out += [V.text(fields[f]).alias(f) for f in S.METADATA_TEXT_FIELDS]
    out.append(
        F.transform(
            V.as_array(fields["subject_dimensions"]),
            lambda e: F.transform_values(V.as_object(e), lambda k, x: V.truncated_int(x)),
        ).alias("subject_dimensions")
    )
    return F.struct(*out).cast(S.METADATA)
