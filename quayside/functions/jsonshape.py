"""Top-level shape checks on JSON text, without materializing the parsed value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# JSON parsing as the text standard has it: no single-quoted strings and no NaN or Infinity
# (Spark's parser allows them unless told not to); raw control characters and leading zeros are already refused.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_sentinel(body: Column) -> Column:
    # "[" body ",[]]": a parser that stops after the first complete value cannot reach the
    # sentinel, so trailing text, a second value or a truncated value all show.
    return F.concat(F.lit("["), body, F.lit(",[]]"))


def is_one_json_value(body: Column) -> Column:
    """True when the text is exactly one complete JSON value (empty text is not)."""
    w = F.from_json(_with_sentinel(body), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(w) == 2) & (w[1] == F.lit("[]")), F.lit(False))


def array_elements(body: Column) -> Column:
    """Raw texts of the elements when the text is exactly one JSON array, else null.

    Validity, shape and the elements come out of one parse of the text. That parse drops the
    quotes of string elements, so a string that holds an object's text would pass for an
    object. Such a string is given as null; only texts that may hold one are parsed again.
    """
    w = F.from_json(_with_sentinel(body), "array<array<string>>", STRICT_JSON)
    elements = F.when((F.size(w) == 2) & (F.size(w[1]) == 0), w[0])
    typed = F.from_json(_with_sentinel(body), "array<array<variant>>", STRICT_JSON)[0]
    return without_texts(body, elements, typed)


def without_texts(body: Column, elements: Column, typed: Column) -> Column:
    """``elements`` with null for every string that holds an object's text. ``typed`` has the
    same elements as variants; only bodies that may hold such a string are parsed for it."""
    checked = F.zip_with(elements, typed, lambda e, v: F.when(~(F.schema_of_variant(v).eqNullSafe("STRING") & e.rlike(r"\A\s*\{")), e))
    return F.when(body.rlike(r'[\[,]\s*"\s*[{\\]'), F.coalesce(checked, elements)).otherwise(elements)


def first_token(body: Column) -> Column:
    """First character after JSON white space: ``[`` for an array, ``{`` for an object."""
    return F.regexp_extract(body, r"\A[ \t\r\n]*(.)", 1)


def is_array(body: Column) -> Column:
    return first_token(body) == F.lit("[")


def is_object(body: Column) -> Column:
    return first_token(body) == F.lit("{")


def has_member(body: Column, name: str) -> Column:
    """True when an object has the member, whatever its value (null included)."""
    return F.coalesce(F.array_contains(F.json_object_keys(body), F.lit(name)), F.lit(False))


def string_literal(c: Column) -> Column:
    """JSON string literal of a text column, with JSON escaping (null stays null).

    ``to_json(array(x))`` gives ``["..."]``; the literal is that text without the brackets.
    """
    wrapped = F.to_json(F.array(c))
    return F.when(c.isNotNull(), F.regexp_replace(F.regexp_replace(wrapped, r"\A\[", ""), r"\]\z", ""))


def parsed_object(body: Column, schema: str) -> Column:
    """The text parsed with struct ``schema`` when it is exactly one JSON object; else null."""
    w = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), f"array<{schema}>", STRICT_JSON)
    return F.when((F.size(w) == 2) & w[0].isNotNull(), w[0])


def object_member_list(body: Column, member: str) -> Column:
    """Raw texts of ``member``'s elements when the text is exactly one JSON object whose
    ``member`` is an array; null otherwise (invalid text, not an object, member missing,
    null or not an array). One parse does the check and the extraction. An element that is
    a string holding an object's text is given as null, as in ``array_elements``.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(",{}]"))
    w = F.from_json(wrapped, f"array<struct<`{member}`:array<string>>>", STRICT_JSON)
    elements = F.when((F.size(w) == 2) & w[0].isNotNull(), w[0][member])
    typed = F.from_json(wrapped, f"array<struct<`{member}`:array<variant>>>", STRICT_JSON)[0][member]
    return without_texts(body, elements, typed)


def with_parsed(df: DataFrame, **exprs: Column) -> DataFrame:
    """``df`` plus columns computed exactly once per row.

    Catalyst pushes filters below a projection by copying the projected expression into
    the filter, so a filter on a field of parsed JSON would parse every body twice. A
    generator output cannot be copied that way: ``inline`` over a one-element array
    evaluates the expressions once and filters stay above it.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))
