"""SQL expressions for trimming strings and for parsing and formatting numbers."""

from __future__ import annotations

from skyledger.functions.sql import text_literal

# Unicode whitespace and the separators U+001C..U+001F. The highest such code point is U+3000.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Stricter than Spark's built-in casts, which also accept "85F", "1d", "0x1p3" and "NaN".
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({text}, {text_literal(WHITE_SPACE)})"


def strip_to_null(text: str) -> str:
    """Trim whitespace, returning null if the result is empty."""
    return f"nullif({strip(text)}, '')"


def is_blank(text: str) -> str:
    """Check whether the string is empty or contains only whitespace."""
    return f"({strip(text)} = '')"


def parse_number(
    text: str, pattern: str = DECIMAL_PATTERN, data_type: str = "double"
) -> str:
    """Parse the string as a number if it fully matches ``pattern``, otherwise return null."""
    return f"try_cast(regexp_extract({text}, r'{pattern}', 0) AS {data_type})"


def format_decimal(number: str, decimals: int) -> str:
    """Format a number to match the dashboard: half-even rounding of the exact binary value, ``N/A`` for null."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return f"coalesce(format_number({number}, '{pattern}'), 'N/A')"
