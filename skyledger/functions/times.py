"""Date and timestamp SQL expressions that are independent of the session time zone.

``zone`` arguments are also SQL expressions: a column of valid zone names, or ``zones.zone_literal(name)``.
"""

from __future__ import annotations

from skyledger.functions.sql import null_if_out_of_range

# Inclusive range of epoch seconds covering the years 1 to 9999.
EPOCH_RANGE = (-62135596800, 253402300799)

HOUR_MICROS = 3_600_000_000

# Maps IANA names missing from the JVM to zones with the same rules.
ZONE_ALIASES = {"ROC": "Asia/Taipei", "Factory": "UTC"}

_UTC = "'UTC'"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def from_epoch(seconds: str) -> str:
    """Convert epoch seconds to a timestamp. Values outside ``EPOCH_RANGE``, such as epoch milliseconds, become null."""
    return f"timestamp_seconds({null_if_out_of_range(seconds, *EPOCH_RANGE)})"


def time_bucket(ts: str, bucket_seconds: int) -> str:
    """Return the index, counted from the epoch, of the fixed-width bucket containing the timestamp."""
    return f"floor(unix_seconds({ts}) / {bucket_seconds})"


def epoch_hour(ts: str) -> str:
    """Convert a timestamp to whole hours since the epoch, for hour arithmetic."""
    return time_bucket(ts, 3600)


def from_epoch_hour(hour_index: str) -> str:
    """Return the start timestamp of the given epoch hour."""
    return f"timestamp_seconds(({hour_index}) * 3600L)"


def add_hours(ts: str, hours: int | str) -> str:
    """Add elapsed hours to a timestamp, regardless of DST or other offset transitions."""
    return f"timestamp_micros(unix_micros({ts}) + ({hours}) * {HOUR_MICROS}L)"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed whole seconds, rounded toward negative infinity."""
    micros = f"(unix_micros({end}) - unix_micros({start}))"
    return f"(({micros} - pmod({micros}, 1000000)) DIV 1000000)"


def utc_day(ts: str) -> str:
    """Return the timestamp's date in UTC."""
    return f"date_from_unix_date(int({time_bucket(ts, 86400)}))"


def _resolve_zone_alias(zone: str) -> str:
    if zone.startswith("'"):
        return f"'{ZONE_ALIASES.get(zone[1:-1], zone[1:-1])}'"
    when_clauses = " ".join(
        f"WHEN '{alias}' THEN '{target}'" for alias, target in ZONE_ALIASES.items()
    )
    return f"CASE {zone} {when_clauses} ELSE {zone} END"


def _to_local_time(ts: str, zone: str) -> str:
    return f"from_utc_timestamp({ts}, {_resolve_zone_alias(zone)})"


def local_day(ts: str, zone: str) -> str:
    """Return the timestamp's date in the given time zone."""
    return utc_day(_to_local_time(ts, zone))


def local_hour_of_day(ts: str, zone: str) -> str:
    """Return the timestamp's hour of day (0 to 23) in the given time zone."""
    return f"int(pmod({epoch_hour(_to_local_time(ts, zone))}, 24))"


def seconds_past_hour(ts: str, zone: str) -> str:
    """Return the number of seconds past the hour in the given time zone."""
    return f"pmod(unix_seconds({_to_local_time(ts, zone)}), 3600)"


def local_hour_start(ts: str, zone: str) -> str:
    """Truncate a timestamp to its local hour. An hour repeated by a DST transition counts as two distinct hours.

    After a 30-minute transition, the resulting partial hour starts at the transition.
    """
    using_prior_offset = f"pmod(unix_seconds({_to_local_time(f'{ts} - INTERVAL 30 MINUTES', zone)}) + 1800, 3600)"
    return f"timestamp_seconds(unix_seconds({ts}) - least({seconds_past_hour(ts, zone)}, {using_prior_offset}))"


def local_day_start(day: str, zone: str) -> str:
    """Return the timestamp at which the date starts in the given time zone."""
    return f"to_utc_timestamp(timestamp_seconds(unix_date({day}) * 86400L), {_resolve_zone_alias(zone)})"


def to_local_timestamp_ntz(ts: str, zone: str) -> str:
    """Convert a timestamp to wall-clock time in the given time zone, as a ``TIMESTAMP_NTZ``."""
    return f"timestampadd(MICROSECOND, unix_micros({_to_local_time(ts, zone)}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def format_local_time(ts: str, zone: str) -> str:
    """Format a timestamp as ``HH:MM`` in the given time zone."""
    return (
        f"substr(split_part(string({to_local_timestamp_ntz(ts, zone)}), ' ', 2), 1, 5)"
    )


def format_sql_time(ts: str) -> str:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, with fractional seconds as needed."""
    return f"string({to_local_timestamp_ntz(ts, _UTC)})"


def format_iso(ts: str) -> str:
    """Format a timestamp as ISO-8601 in UTC with a ``+00:00`` offset, including six-digit microseconds if nonzero."""
    micros = f"pmod(unix_micros({ts}), 1000000)"
    fraction = f"if({micros} = 0, '', concat('.', lpad(string({micros}), 6, '0')))"
    return f"concat(replace(substr({format_sql_time(ts)}, 1, 19), ' ', 'T'), {fraction}, '+00:00')"


def parse_iso(text: str) -> str:
    """Parse an ISO-8601 timestamp that ends in ``Z`` or an offset. Return null for any other input."""
    return rf"CASE WHEN {text} RLIKE r'\A{_DATE}T{_TIME}{_OFFSET}\z' THEN try_cast({text} AS timestamp_ltz) END"


def parse_sql_time(text: str) -> str:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with optional fraction and offset (default UTC). Return null if invalid."""
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'\A{_DATE} {_TIME}{_OFFSET}\z' THEN {text}
        WHEN {text} RLIKE r'\A{_DATE} {_TIME}\z' THEN concat({text}, 'Z')
    END AS timestamp_ltz)"""


def parse_date(text: str) -> str:
    """Parse a date in strict ``YYYY-MM-DD`` format. Return null if invalid."""
    return rf"CASE WHEN {text} RLIKE r'\A{_DATE}\z' THEN try_cast({text} AS date) END"
