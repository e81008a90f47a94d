"""Detect and redact credentials in text using regex patterns and assignment analysis.

Three patterns match well-known secret formats. In addition, a literal is flagged if it is assigned to a sensitive
name, directly or through other constants, and the resolved value looks like a credential.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from skyledger.llm.assignments import Assignment, score_literals
from skyledger.llm.batches import map_texts

REDACTED = "<redacted>"

# Maps each kind to a regex whose last group captures the secret, and the minimum length of that group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*SECRET_PATTERNS, "literal")

# Name suffixes that indicate a credential, keyed by confidence. Any neutral suffixes after them are ignored.
SENSITIVE_SUFFIXES = {
    1.0: "password passwd passphrase pwd secret apikey privatekey secretkey accesskey signingkey encryptionkey",
    0.9: "token credential credentials authorization masterkey authkey",
    0.6: "pass auth",
}
NEUTRAL_SUFFIXES = "value val str string text hex base64 b64 bytes prod production dev test live old new"

# Placeholder values and references to credentials stored elsewhere.
_PLACEHOLDER = re.compile(
    r"(.)\1*|<.*>|\[.*\]|\$?\{.*\}|\$\w+|%.*[%s]|(?:your|insert|enter|replace)[-_ ].*|change[-_]?me"
    r"|example|placeholder|redacted|password|secret|string|undefined|required|optional",
    re.IGNORECASE | re.DOTALL,
)
_VARIABLE = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)*[.:!?]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+(?:64)?|[A-Z]+(?![a-z])(?:64)?")
_CHARACTER_CLASSES = [
    re.compile(char_class) for char_class in ("[a-z]", "[A-Z]", r"\d", r"[^A-Za-z\d\s]")
]
_LEAST_LENGTH, _FULL_LENGTH = 6, 12

# Ordinary words are pronounceable and have forms such as "again", "OAuth2", "2FA" and "3600".
_ORDINARY_WORD = re.compile(
    r"[A-Z]*+[a-z]*+(?:[A-Z][a-z]{2,}+)*+[A-Z]{0,4}\d{0,4}|\d{1,8}[A-Za-z]{0,4}"
)
_UNPRONOUNCEABLE = re.compile(r".{32}|(?=.{16}).*[^aeiouy\d]{5}", re.IGNORECASE)
_ALPHANUMERIC = re.compile(r"[A-Za-z0-9]+")
_ESCAPE = re.compile(r"\\(?:u[0-9A-Fa-f]{4}|[nrt])")
_SYMBOL_IN_WORD = re.compile(r"(?<!%)[A-Za-z0-9][!#$%*^~]++[A-Za-z0-9]")
_PEM_BLOCK = re.compile(r"---- ?BEGIN [A-Z0-9 ]++----")

_SUFFIX_WEIGHTS = {
    suffix: weight
    for weight, suffixes in SENSITIVE_SUFFIXES.items()
    for suffix in suffixes.split()
}
_SENSITIVE_NAME = "(?i)" + "|".join(
    suffix.replace("key", r"[^a-z\s]*key") for suffix in _SUFFIX_WEIGHTS
)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "target": pa.string(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)


def find_secrets(text: Column | str = "text", threshold: float = 0.5) -> Column:
    """Return all secrets as an array of ``kind``, ``start``, ``end``, ``target``, ``score``, ``match_start`` structs.

    Offsets are in code points and ``end`` is exclusive. Findings are sorted by start, then in ``KINDS`` order, and
    different kinds may overlap. A ``literal`` is reported with its assignment target if its score meets the threshold
    and no pattern match has an identical span. Null or empty text yields no findings.

    ``start`` is the offset of the secret itself and ``match_start`` is the offset of the full regex match. They differ
    only for ``assign``, where the match begins with the name.
    """

    def scan_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(list(_scan_texts(texts, threshold)), pa.list_(_FINDING_TYPE))

    fields = "kind: string, start: bigint, end: bigint, target: string, score: double, match_start: bigint"
    return map_texts(text, lambda: scan_chunk, f"array<struct<{fields}>>")


def redact_secrets(text: Column | str = "text", threshold: float = 0.5) -> Column:
    """Replace every secret with ``REDACTED``. Overlapping secrets are merged and nulls are preserved."""
    redacted = map_texts(text, lambda: partial(_redact, threshold=threshold), "string")
    return when(isnotnull(text), redacted)


def score_assignment(assignment: Assignment) -> float:
    """Return a score from 0 to 1: the name's sensitivity times how closely the value resembles a credential."""
    parts = [part.lower() for part in _NAME_PART.findall(assignment.name)]
    while parts and parts[-1] in NEUTRAL_SUFFIXES.split():
        parts.pop()
    sensitivity = max(
        _SUFFIX_WEIGHTS.get("".join(parts[-count:]), 0.0) for count in (1, 2)
    )
    value = assignment.value
    if not sensitivity or len(value) < _LEAST_LENGTH or _PLACEHOLDER.fullmatch(value):
        return 0.0
    if not assignment.quoted and _VARIABLE.fullmatch(value):
        return 0.0
    num_char_classes = sum(
        bool(char_class.search(value)) for char_class in _CHARACTER_CLASSES
    )
    value_score = min(
        0.2 + 0.4 * min(len(value) / _FULL_LENGTH, 1) + 0.15 * num_char_classes, 1.0
    )
    is_sentence = (
        value.count(" ") > 1 and parts[-1] != "passphrase" and _is_natural_text(value)
    )
    return sensitivity * value_score * (0.4 if is_sentence else 1)


def _is_natural_text(value: str) -> bool:
    """Return whether the value contains only words, numbers and punctuation, with no PEM block or random token."""
    if _PEM_BLOCK.search(value) or _SYMBOL_IN_WORD.search(value):
        return False
    words = _ALPHANUMERIC.findall(_ESCAPE.sub(" ", value))
    return all(
        _ORDINARY_WORD.fullmatch(word) and not _UNPRONOUNCEABLE.match(word)
        for word in words
    )


def _scan_texts(texts: pa.Array, threshold: float) -> Iterator[list[tuple]]:
    """Yield the findings for each text, using Arrow's linear-time regex engine to prefilter the kinds to scan for."""
    patterns = [*(pattern for pattern, _ in SECRET_PATTERNS.values()), _SENSITIVE_NAME]
    for text, *matches in zip(
        texts,
        *(pc.match_substring_regex(texts, pattern).to_pylist() for pattern in patterns),
    ):
        kinds = [kind for kind, has_match in zip(KINDS, matches) if has_match]
        yield _scan_text(text.as_py(), kinds, threshold) if kinds else []


def _scan_text(text: str, kinds: list[str], threshold: float) -> list[tuple]:
    findings = [
        (kind, *match.span(1), None, 1.0, match.start())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        if kind in kinds
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    if "literal" in kinds:
        spans = {finding[1:3] for finding in findings}
        findings += [
            ("literal", start, end, target, score, start)
            for start, end, target, score in score_literals(text, score_assignment)
            if score >= threshold and (start, end) not in spans
        ]
    return sorted(findings, key=lambda finding: finding[1])


def _redact(texts: pa.Array, threshold: float) -> pa.Array:
    findings = list(_scan_texts(texts, threshold))
    has_findings = pa.array(map(bool, findings), pa.bool_())
    redacted = map(
        _redact_spans, texts.filter(has_findings).to_pylist(), filter(None, findings)
    )
    return pc.replace_with_mask(texts, has_findings, pa.array(redacted, texts.type))


def _redact_spans(text: str, findings: list[tuple]) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
