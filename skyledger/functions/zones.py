"""Time zone resolution. Only exact IANA names are valid; Spark itself would accept offsets and fail on typos."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import SparkSession

from skyledger.functions.times import ZONE_ALIASES
from skyledger.runtime import get_java_class
from skyledger.schema import DEFAULT_TIMEZONE

FALLBACK_ZONE = "UTC"

# IANA names that Spark resolves although the JVM doesn't list them.
_UNLISTED_NAMES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zone names that Spark's JVM supports, directly or through an alias."""
    spark = SparkSession.active()
    zone_ids = get_java_class(spark, "java.time.ZoneId").getAvailableZoneIds()
    jvm_names = get_java_class(spark, "java.lang.String").join(",", zone_ids).split(",")
    return frozenset(
        name
        for name in (*jvm_names, *_UNLISTED_NAMES, *ZONE_ALIASES)
        if not name.startswith("SystemV/")
    )


def zone_literal(configured_zone: str | None) -> str:
    """Resolve a time zone setting to a SQL literal, using the default if unset and UTC if unrecognised."""
    name = DEFAULT_TIMEZONE if configured_zone is None else configured_zone
    if name not in zone_names():
        logging.getLogger(__name__).warning(
            "%r is not an IANA time zone, using %s", name, FALLBACK_ZONE
        )
        name = FALLBACK_ZONE
    return f"'{name}'"


def resolve_zone(zone_column: str) -> str:
    """Resolve a column of time zone settings with the same fallbacks as ``zone_literal``."""
    valid_names = ", ".join(f"'{name}'" for name in sorted(zone_names()))
    return f"""CASE
        WHEN {zone_column} IS NULL THEN '{DEFAULT_TIMEZONE}'
        WHEN {zone_column} IN ({valid_names}) THEN {zone_column}
        ELSE '{FALLBACK_ZONE}'
    END"""
