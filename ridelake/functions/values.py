"""Column expressions for code lookups, rule matching and parsing booleans and numbers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    expr,
    get,
    least,
    lit,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def lookup(key: Column, mapping: Mapping, default=None) -> Column:
    """Look up ``key`` in ``mapping``, returning ``default`` for an unknown or null key."""
    return coalesce(try_element_at(expr(sql_literal(mapping)), key), lit(default))


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the name of the first matching rule."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array."""
    return array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating an expensive ``value`` once however often it is referenced."""
    return get(transform(array(value), function), 0)


def to_boolean(text: Column) -> Column:
    """Parse true/t/yes/y/1 and false/f/no/n/0, trimmed and case-insensitive. Other values become null."""
    return text.try_cast("boolean")


def to_number(text: Column) -> Column:
    """Parse plain decimal notation. Anything else, such as ``2,5`` or ``1e3``, becomes null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def plain_name(text: Column) -> Column:
    """Normalise a French name by trimming, uppercasing and removing accents."""
    return translate(upper(trim(text)), "ÀÂÄÇÉÈÊËÎÏÔÖÙÛÜŸ", "AAACEEEEIIOOUUUY")


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def zip_shortest(first: Column, second: Column) -> Column:
    """Zip two arrays, truncating to the shorter one. Return null if either is null."""
    length = least(array_size(first), array_size(second))
    return F.slice(arrays_zip(first, second), lit(1), length)


def sql_literal(value: str | int | tuple | Mapping | None) -> str:
    """Render a constant as a SQL literal, so an entire mapping can be passed to Spark in one call."""
    if isinstance(value, Mapping):
        return f"map({', '.join(map(sql_literal, chain.from_iterable(value.items())))})"
    if isinstance(value, tuple):
        return f"array({', '.join(map(sql_literal, value))})"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)
