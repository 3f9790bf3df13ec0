"""Derive the trigrams a text must contain to match a regular expression (Cox 2012).

Trigrams are three bytes of UTF-8 with ASCII letters lowercased. A query may produce false
positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

# Limit on the number of exact strings tracked for one part of the pattern.
_MAX_EXACT_STRINGS = 64
_MAX_CLASS_SIZE = 8
_REPEAT_OPCODES = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")


@dataclass(frozen=True)
class AllOf:
    """A conjunction: matches if all of its subqueries match."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """A disjunction: matches if any of its subqueries matches."""

    parts: frozenset


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _combine(query_type: type, queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, query_type) else [q] for q in queries)
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)


def _query_for_literals(literals: set[bytes]) -> Query:
    queries = (
        _combine(AllOf, (s[i : i + 3] for i in range(len(s) - 2))) for s in literals
    )
    return _combine(AnyOf, queries)


def _expand_char_class(members: list) -> list[int]:
    """Return the code points of a character class, or an empty list if it is large or negated."""
    if any(opcode.name not in ("LITERAL", "RANGE") for opcode, _ in members):
        return []
    ranges = [
        value if opcode.name == "RANGE" else (value, value) for opcode, value in members
    ]
    if sum(last - first + 1 for first, last in ranges) > _MAX_CLASS_SIZE:
        return []
    return [
        code_point for first, last in ranges for code_point in range(first, last + 1)
    ]


def _as_query(known: set[bytes] | Query) -> Query:
    return _query_for_literals(known) if isinstance(known, set) else known


def _analyse_alternation(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _combine(AnyOf, map(_as_query, branches))


def _analyse_item(opcode: str, value) -> set[bytes] | Query:
    """Return the exact strings a pattern item can match, or else a query its matches satisfy."""
    if opcode in ("LITERAL", "IN"):
        code_points = [value] if opcode == "LITERAL" else _expand_char_class(value)
        return {
            chr(cp).encode(errors="surrogatepass").lower() for cp in code_points
        } or MATCH_ALL
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {b""}
    if opcode == "BRANCH":
        return _analyse_alternation([_analyse(branch) for branch in value[1]])
    if opcode == "ATOMIC_GROUP":
        return _analyse(value)
    if opcode == "SUBPATTERN":
        _, added_flags, _, body = value
        return MATCH_ALL if added_flags & re.UNICODE else _analyse(body)
    if opcode in _REPEAT_OPCODES:
        min_count, max_count, body = value
        if max_count <= 3:
            return _analyse_alternation(
                [_analyse(list(body) * n) for n in range(min_count, max_count + 1)]
            )
        return _as_query(_analyse(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _analyse(items: Iterable) -> set[bytes] | Query:
    required, literals = [], {b""}
    for opcode, value in items:
        item_result = _analyse_item(opcode.name, value)
        if not isinstance(item_result, set):
            required += [_query_for_literals(literals), item_result]
            literals = {b""}
        elif len(literals) * len(item_result) <= _MAX_EXACT_STRINGS:
            literals = {
                prefix + suffix for prefix in literals for suffix in item_result
            }
        else:
            required.append(_query_for_literals(literals))
            literals = item_result
    return (
        _combine(AllOf, [*required, _query_for_literals(literals)])
        if required
        else literals
    )


def trigram_query(pattern: str) -> Query:
    """Build the query for a Python regex in ASCII mode; ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyse(_parser.parse(pattern, re.ASCII)))
