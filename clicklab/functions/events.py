"""Clickstream-specific expressions: event names, revenue, durations and day arithmetic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklab.functions.casts import _col, strip_ws

MICROS_PER_DAY = 86_400_000_000


def normalize_event_name(c, aliases: Mapping[str, str]) -> Column:
    """Strip outer white space, lower-case, turn each space into '_', then apply one alias.

    NULL gives the empty name ''. The alias lookup is a CASE expression, so it stays
    inside whole-stage code generation.
    """
    base = F.translate(F.lower(strip_ws(_col(c))), " ", "_")
    out = None
    for raw, name in aliases.items():
        out = (F.when(base == raw, F.lit(name)) if out is None
               else out.when(base == raw, F.lit(name)))
    named = base if out is None else out.otherwise(base)
    return F.coalesce(named, F.lit(""))


def net_revenue(name, price, qty, discount, purchase_event: str = "purchase") -> Column:
    """price * quantity - discount on purchase rows (NULL if the discount is NULL), else 0."""
    return (F.when(_col(name) == purchase_event,
                   _col(price) * _col(qty) - _col(discount))
            .otherwise(F.lit(0.0)))


def micros_between(start, end) -> Column:
    """Exact signed microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def duration_seconds(start, end) -> Column:
    """Fractional seconds from ``start`` to ``end``; negative when the end comes first."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def add_days(ts, n: int) -> Column:
    """``ts`` plus n periods of 24 hours, keeping the time of day."""
    return _col(ts) + F.make_dt_interval(F.lit(int(n)))


def event_day(ts) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(_col(ts))


def encode_properties(*cols) -> Column:
    """JSON text of the given columns, as the collector stores an event payload."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))


def decode_properties(c, schema: str) -> Column:
    """Parse a JSON payload into a struct of ``schema`` (a DDL string).

    Invalid JSON gives NULL, and a field whose JSON value does not fit its declared
    type (a quoted number, a fraction for an integer, an out-of-range value) is NULL.
    """
    # The reader stops after the first value. Within an array before another value, what
    # follows counts too, also a bracket that would end the array early.
    read = F.from_json(F.concat(F.lit("["), _col(c), F.lit(",{}]")), f"array<struct<{schema}>>",
                       {"allowSingleQuotes": "false"})
    return F.when(F.size(read) == 2, read[0])
