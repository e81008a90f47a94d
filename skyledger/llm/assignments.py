"""Parse assignments from source code and configuration files, with constant propagation.

The lexer is language-agnostic. It recognises ``name = value`` with the usual operators, quoted keys, subscripts
and type annotations, as well as setters, key-value calls, XML elements, ``#define`` and ``ENV``. A value is a
concatenation of string literals, PEM blocks, unquoted words and references to previously assigned names.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

_TARGET = re.compile(
    r"""
      (?<![\w.-]) (?:
          (?:define|ENV) [ \t]+ (?P<directive>\w++) [ \t]++ (?!=)
        | (?P<name>[A-Za-z_][\w.-]*+) (?:
              ["']? \]? [ \t]*+ (?: :[ \t]*+ [A-Za-z&][\w.<>\[\]?]{0,40} [ \t]+= | := | => | [+?.]?= | :(?![:/]) ) (?!=)
            | ["'] [ \t]*+ , (?=[ \t]*["'])
            | (?P<call>\() (?=["'])
          )
      ) [ \t]*+
    | --(?P<option>[A-Za-z][\w-]*+)=
    | <(?P<element>[A-Za-z_][\w.-]*+)>
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
      [bfruBFRU@]{0,2} (?:
          \"\"\"(?P<long>(?s:.*?))\"\"\"
        | "(?P<double>(?:[^"\\\n]++|\\.)*+)"
        | '(?P<single>(?:[^'\\\n]++|\\.)*+)'
        | `(?P<back>[^`\n]*+)`
      )
    | (?: (?P<quote>["'`]) | [|>][+-]? )? \s*+
      (?P<pem>(?: \s*+ -----BEGIN[A-Z0-9 ]++----- (?:[^-]++|-(?!----))*+ -----END[A-Z0-9 ]++----- )++)
      (?: \s*+ (?P=quote) )?
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;<>(){}\[\]])++) (?![(\[])
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+ (?: (?:\+|\.\.?|\|\|) (?:\s|\\\n)*+ | (?:\\\n[ \t]*+)? (?=["']) )""",
    re.VERBOSE,
)
_REFERENCE = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")

# Values can double in length on every line, so referenced values are truncated to this length for scoring.
_MAX_SCORED_LENGTH = 256


@dataclass
class Assignment:
    """A name with its constant-folded value, its literal spans, and the indices of the assignments it references."""

    name: str
    value: str = ""
    quoted: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in source order. A reference resolves to the latest preceding assignment to that name."""
    assignments: list[Assignment] = []
    index_by_name: dict[str, int] = {}

    def append_reference(name: str) -> None:
        current.sources.append(index_by_name[name])
        current.value += assignments[index_by_name[name]].value[:_MAX_SCORED_LENGTH]
        current.quoted |= assignments[index_by_name[name]].quoted

    def append_literal(start: int, end: int) -> None:
        if start < end:
            current.literals.append((start, end))
            current.value += text[start:end]

    pos = 0
    while target := _TARGET.search(text, pos):
        current = Assignment(
            next(filter(None, target.group("name", "directive", "option", "element")))
        )
        if target[0].rstrip().endswith(("+=", ".=")) and current.name in index_by_name:
            append_reference(current.name)
        pos = target.end()
        for term in _iter_terms(text, pos):
            start, end = term.span(term.lastgroup)
            pos, unquoted = term.end(), term["bare"]
            if unquoted and all(name in index_by_name for name in unquoted.split("+")):
                for name in unquoted.split("+"):
                    append_reference(name)
                continue
            current.quoted |= not unquoted or bool(target["element"])
            for reference in _REFERENCE.finditer(text, start, end):
                if (name := reference[1] or reference[2]) in index_by_name:
                    append_literal(start, reference.start())
                    append_reference(name)
                    start = reference.end()
            append_literal(start, end)
        if target["call"]:
            # Rescan the argument, since it may itself be a key.
            pos = target.end()
        else:
            index_by_name[current.name] = len(assignments)
        assignments.append(current)
    return assignments


def score_literals(
    text: str, score_fn: Callable[[Assignment], float]
) -> Iterator[tuple[int, int, str, float]]:
    """Yield each literal's start and end, with the name and score of the top-scoring assignment it propagates to."""
    assignments = parse_assignments(text)
    best = [(score_fn(assignment), assignment.name) for assignment in assignments]
    for index, assignment in reversed(list(enumerate(assignments))):
        for source in assignment.sources:
            best[source] = max(best[source], best[index])
        yield from (
            (start, end, best[index][1], best[index][0])
            for start, end in assignment.literals
        )


def _iter_terms(text: str, pos: int) -> Iterator[re.Match]:
    while term := _TERM.match(text, pos):
        yield term
        if not (concat_match := _CONCAT_OPERATOR.match(text, term.end())):
            return
        pos = concat_match.end()
