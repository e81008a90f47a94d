"""Extract loosely typed JSON values from a variant column.

A variant preserves each value's JSON type, which the coercion rules depend on: the number ``72.9``
coerces to the integer 72, but the string ``"72.9"`` is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from skyledger.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_number,
    strip,
)

# Falsy JSON values, treated as empty where a section is expected.
_EMPTY_VALUES = """('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')"""


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a variant column, such as ``JsonValue("doc")["location"]["lat"]``.

    Methods return SQL expressions. A missing path is treated as JSON null.
    """

    column: str
    path: str = "$"

    def __getitem__(self, step: str | int) -> JsonValue:
        return JsonValue(
            self.column,
            self.path + (f"[{step}]" if isinstance(step, int) else f".{step}"),
        )

    def get(self, data_type: str = "variant") -> str:
        """Extract the value using Spark's built-in cast to ``data_type``, returning null on failure."""
        return f"try_variant_get({self.column}, '{self.path}', '{data_type}')"

    def is_missing(self) -> str:
        """Check whether the value is absent or JSON null."""
        return f"({self.get('string')} IS NULL)"

    def string_only(self) -> str:
        """Return the value if it is a JSON string, otherwise null. Relies on only strings being castable to binary."""
        return f"string({self.get('binary')})"

    def is_string(self) -> str:
        """Check whether the value is a JSON string."""
        return f"({self.get('binary')} IS NOT NULL)"

    def is_number(self) -> str:
        """Check whether the value is a JSON number, excluding strings and booleans that can be cast to one."""
        is_boolean = f"{self.get('double')} IN (0, 1) AND {self.get('string')} IN ('true', 'false')"
        return f"({self.get('double')} IS NOT NULL AND NOT {self.is_string()} AND NOT ({is_boolean}))"

    def is_object(self) -> str:
        """Check whether the value is a JSON object."""
        return f"({self.get('struct<>')} IS NOT NULL)"

    def is_array(self) -> str:
        """Check whether the value is a JSON array."""
        return f"({self.get('array<struct<>>')} IS NOT NULL)"

    def is_empty(self) -> str:
        """Check whether the value is missing, null, false, zero, or an empty string, array or object."""
        return f"(coalesce(to_json({self.get()}), 'null') IN {_EMPTY_VALUES})"

    def json_type(self) -> str:
        """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
        return f"""CASE
            WHEN {self.is_object()} THEN 'object'
            WHEN {self.is_array()} THEN 'array'
            WHEN {self.is_string()} THEN 'string'
            WHEN {self.is_missing()} THEN 'null'
            WHEN {self.is_number()} THEN 'number'
            ELSE 'boolean'
        END"""

    def members(self) -> str:
        """Return an object's fields as a map of variants, or an empty map for any other value."""
        return f"coalesce({self.get('map<string, variant>')}, map())"

    def as_double(self) -> str:
        """Coerce a number, boolean (1 or 0) or trimmed decimal string to a double. Other values become null."""
        return self._as_number(DECIMAL_PATTERN, "double")

    def as_integer(self) -> str:
        """Coerce a number, boolean or optionally signed digit string to an integer.

        Numbers are truncated toward zero. Other values become null.
        """
        return self._as_number(INTEGER_PATTERN, "bigint")

    def as_text(self) -> str:
        """Return a trimmed string, or the JSON text of a number or boolean.

        Blank strings, arrays and objects become null.
        """
        text = self.get("string")
        # A variant renders 30.0 as "30", but its type is still decimal.
        is_whole_decimal = f"schema_of_variant({self.get()}) LIKE 'DECIMAL(%,0)' AND length({text}) < 19"
        return f"""nullif(CASE
            WHEN {self.is_string()} THEN {strip(text)}
            WHEN substr({text}, 1, 1) IN ('[', '{{') THEN NULL
            WHEN {is_whole_decimal} THEN concat({text}, '.0')
            ELSE {text}
        END, '')"""

    def coerce(self, data_type: str) -> str:
        """Coerce the value for the given column type. Integers remain 64-bit until their range is validated."""
        return {
            "string": self.as_text,
            "double": self.as_double,
            "int": self.as_integer,
        }[data_type]()

    def accepted(self, data_type: str) -> str:
        """Return the value as a double if ``coerce`` accepts its format for the numeric type, otherwise null.

        The value is neither truncated nor range-checked.
        """
        return self._as_number(
            INTEGER_PATTERN if data_type == "int" else DECIMAL_PATTERN, "double"
        )

    def _as_number(self, pattern: str, data_type: str) -> str:
        parsed = parse_number(strip(self.string_only()), pattern, data_type)
        return f"if({self.is_string()}, {parsed}, {self.get(data_type)})"


def with_pushdown_barrier(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Catalyst inlines a plain projection into every filter pushed through it, which would parse a
    document once per predicate. It never pushes a filter below a generator whose output it references.
    """
    return f"explode(array({expression}))"
