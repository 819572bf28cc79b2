"""Type tests and strict conversions over VARIANT values.

Casting a variant coerces (``"3"`` becomes 3, ``true`` becomes 1), so every conversion here is
guarded by a test of the value's JSON type. ``schema_of_variant`` names that type: numbers are
``BIGINT``, ``DECIMAL(p,s)`` or ``DOUBLE``; a JSON null is ``VOID``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First three letters of the numeric type names schema_of_variant reports (TINYINT, SMALLINT,
# INT, BIGINT, FLOAT, DOUBLE, DECIMAL(p,s)); no other JSON type name starts with them.
_NUMBER_PREFIXES = ("TIN", "SMA", "INT", "BIG", "FLO", "DOU", "DEC")


#: The parser takes payloads of any size, but no single text value in them with more characters.
LONGEST_TEXT = 20_000_000


def parse(text: Column) -> Column:
    """JSON text -> variant; null when the text is null, not one whole JSON value, or holds a text
    above LONGEST_TEXT.

    The parser alone stops after the first value and ignores what follows. So the text is parsed as
    the first of two items of an array, the second being the text's hash: text after the value then
    either breaks the array or moves the hash.
    """
    mark = F.concat(F.lit("h"), F.xxhash64(text).cast("string"))
    items = as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))))
    whole = lambda a: (F.size(a) == 2) & F.coalesce(F.try_variant_get(F.get(a, 1), "$", "string") == mark, F.lit(False))
    return F.get(F.transform(F.array(items), lambda a: F.when(whole(a), F.get(a, 0))), 0)


def not_parsed(text: Column, name: str) -> Column:
    """Why :func:`parse` gave nothing for a text that is not null."""
    return F.when(
        F.length(text) > LONGEST_TEXT,
        F.lit(f"{name} is not valid JSON or holds a text above the limit of {LONGEST_TEXT} characters"),
    ).otherwise(F.lit(f"{name} is not valid JSON"))


def as_object(v: Column) -> Column:
    """The variant as ``map<string,variant>``, or null when it is not a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The variant as ``array<variant>``, or null when it is not a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>")


def field(obj: Column, key: str | Column) -> Column:
    """Value of ``key`` in a ``map<string,variant>``; SQL null when the key is missing."""
    return F.try_element_at(obj, key if isinstance(key, Column) else F.lit(key))


def at(v: Column, key: str, kind: str = "variant") -> Column:
    """Value of a JSON object's ``key`` as a type, without taking out its other values; null when it is missing
    or of another kind."""
    return F.try_variant_get(v, f"$.{key}", kind)


def is_absent(v: Column) -> Column:
    """True for a missing value (SQL null) or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_text(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("BOOLEAN"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(F.substring(F.schema_of_variant(v), 1, 3).isin(*_NUMBER_PREFIXES), F.lit(False))


def text(v: Column) -> Column:
    """String value of a variant already known to hold text."""
    return F.try_variant_get(v, "$", "string")


def is_finite_number(v: Column) -> Column:
    """A JSON number within the range of a double."""
    return is_number(v) & F.coalesce(F.abs(to_double(v)) < F.lit(float("inf")), F.lit(False))


def to_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def json_to_double(json: Column) -> Column:
    """The double that a variant's JSON text (``to_json``) stands for; null unless it is a finite number.

    Much cheaper than :func:`is_finite_number` and :func:`to_double`, as casting a variant builds a new
    cast for every value. Only numbers start with a minus or a digit, which sort between the quote
    of a text and all other first characters.
    """
    value = F.when((json >= F.lit("-")) & (json < F.lit(":")), json.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def truncated_int(v: Column) -> Column:
    """A number truncated toward zero to int; null when the result is outside int range."""
    return F.try_variant_get(v, "$", "int")


def is_int_number(v: Column) -> Column:
    """A JSON number whose truncation fits an int (2.7 -> 2 is fine, 3e9 is not)."""
    return is_number(v) & truncated_int(v).isNotNull()


def is_integer(v: Column) -> Column:
    """A JSON number with an integral value inside int range."""
    return is_number(v) & F.coalesce(to_double(v) == truncated_int(v).cast("double"), F.lit(False))


def is_long(v: Column) -> Column:
    """A JSON number with an integral value inside bigint range."""
    return is_number(v) & F.coalesce(to_double(v) == to_long(v).cast("double"), F.lit(False))


def to_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")
