"""Helpers for building SQL expressions and using them with the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, as in ``agg(*aliased_columns(readings="count(*)"))``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def struct(columns: Iterable[str]) -> str:
    """Combine columns into a struct, which is compared field by field with null-safe equality."""
    return f"struct({', '.join(columns)})"


def over(partition_keys: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build a window clause. Each window partition is processed by a single task, so its size must be bounded."""
    partition_by = ", ".join(partition_keys)
    clauses = [
        partition_by and f"PARTITION BY {partition_by}",
        order_by and f"ORDER BY {order_by}",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def null_if_out_of_range(value: str, low: float, high: float) -> str:
    """Return the value if it is in the inclusive range, otherwise null. Never clamps, and NaN is out of range."""
    return f"CASE WHEN {value} >= {low} AND {value} <= {high} THEN {value} END"


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def instant_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL timestamp constant. It must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"timestamp_micros({(timestamp - EPOCH) // timedelta(microseconds=1)}L)"


def text_literal(text: str) -> str:
    """Format a string as a SQL literal, escaping every character the parser could interpret."""
    escaped = "".join(
        f"\\U{ord(char):08x}" if char in "'\\$" or not char.isprintable() else char
        for char in text
    )
    return f"'{escaped}'"
