"""Strict JSON decoding on Spark's VARIANT type.

Payloads are parsed once with ``try_parse_json`` (malformed text, duplicate
keys and empty strings give null).  Each field is then checked by its JSON type
as ``schema_of_variant`` reports it, so a number and a digit string stay
distinguishable -- which ``from_json`` cannot do, since it coerces numbers into
string fields.  Everything runs as JVM expressions inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)\z"
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))\z"
#: Numeric text accepted where a number may come as a string.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"


def parse(text: Column) -> Column:
    """Text to VARIANT; null when the text is not exactly one JSON value.

    The parser stops after the first value and ignores what follows.  Text is one
    value only if it is valid both as an array's single element and as a field.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(as_field.isNotNull() & (F.size(as_array(element)) == 1), F.try_variant_get(element, "$[0]", "variant"))


def as_object(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; null for any other value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A JSON array as ``array<variant>``; null for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def field(obj: Column, name: str) -> Column:
    """Field ``name`` of an object map; null when missing."""
    return F.try_element_at(obj, F.lit(name))


def json_type(v: Column) -> Column:
    """JSON type name of a variant (``STRING``, ``BIGINT``, ``VOID`` for null...)."""
    return F.schema_of_variant(v)


def is_absent(v: Column, t: Column | None = None) -> Column:
    """Missing or JSON null (``t``: the precomputed type name, if any)."""
    t = json_type(v) if t is None else t
    return v.isNull() | (t == F.lit("VOID"))


def is_string(v: Column, t: Column | None = None) -> Column:
    t = json_type(v) if t is None else t
    return t == F.lit("STRING")


def is_integer(v: Column, t: Column | None = None) -> Column:
    t = json_type(v) if t is None else t
    return t.rlike(INTEGER_TYPES)


def is_number(v: Column, t: Column | None = None) -> Column:
    t = json_type(v) if t is None else t
    return t.rlike(NUMBER_TYPES)


def text_of(v: Column) -> Column:
    """A string or number as text (numbers keep their literal digits)."""
    return F.try_variant_get(v, "$", "string")


def only_keys(obj: Column, allowed: Sequence[str]) -> Column:
    """True when every key of the object map is in ``allowed``."""
    return F.size(F.array_except(F.map_keys(obj), F.array(*[F.lit(a) for a in allowed]))) == 0


def optional_string(v: Column, t: Column | None = None) -> Column:
    """Valid when absent or a string."""
    t = json_type(v) if t is None else t
    return is_absent(v, t) | is_string(v, t)


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Label of the first failing check, in order; null when all pass."""
    out = None
    for label, ok in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out

