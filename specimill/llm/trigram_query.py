"""The trigrams that a text must hold for a regular expression to match it (Cox, 2012).

A query may admit texts that do not match, but never rules out one that does. Its trigrams are
ASCII and in lower case, so that one index serves rules that mind case and rules that do not.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import Any

# Subpatterns with more alternatives than this are not expanded into literal strings.
_MAX_STRINGS = 32
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
# Syntax that Python's parser accepts but interprets differently from Java, which runs the match.
_INCOMPATIBLE_SYNTAX_RE = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\(\?[a-z]*[ux]|\\[v0-9]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str] = frozenset()

    def evaluate[Postings](self, get_postings: Callable[[str], Postings]) -> Postings:
        """Combine the trigrams' postings with ``&`` and ``|``. Not defined for ``MATCH_ALL``."""
        operands = (
            get_postings(part) if isinstance(part, str) else part.evaluate(get_postings)
            for part in self.parts
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, operands)

    def trigrams(self) -> set[str]:
        """Return all trigrams in this query and its subqueries."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(needs_all=True)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a Java regex, or return ``MATCH_ALL`` if no required trigram is found."""
    if _INCOMPATIBLE_SYNTAX_RE.search(pattern):
        return MATCH_ALL
    try:
        return _query_for_sequence(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)


def _query_for_strings(strings: set[str]) -> TrigramQuery:
    minimal_strings = [
        s for s in strings if not any(other in s for other in strings - {s})
    ]
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal_strings
    )


def _query_for_sequence(nodes: Iterable[tuple[Any, Any]]) -> TrigramQuery:
    """Build a sequence's query, expanding runs with few alternatives so trigrams can span nodes."""
    clauses, run = [], {""}
    for node in nodes:
        strings = _expand_node(*node)
        if extended_run := _concat_string_sets(run, strings):
            run = extended_run
        else:
            clauses += [_query_for_strings(run), _query_for_node(*node)]
            run = _concat_string_sets({s[-2:] for s in run}, strings) or strings or {""}
    return _all_of([*clauses, _query_for_strings(run)])


def _query_for_node(opcode: Any, value: Any) -> TrigramQuery:
    if opcode is syntax.BRANCH:
        return _any_of(map(_query_for_sequence, value[1]))
    if opcode is syntax.SUBPATTERN:
        return _query_for_sequence(value[3])
    if opcode in _REPEATS:
        min_repeats, _, body = value
        return _query_for_sequence(list(body) * min(min_repeats, 3))
    return MATCH_ALL


def _expand_node(opcode: Any, value: Any) -> set[str] | None:
    """Return all strings a node can match, or None if there are too many or any is non-ASCII."""
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is syntax.LITERAL:
        return _expand_node(syntax.RANGE, (value, value))
    if opcode is syntax.RANGE and value[1] < 128:
        return _union_string_sets(
            {chr(codepoint).lower()} for codepoint in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_string_sets(_expand_node(*member) for member in value)
    if opcode is syntax.BRANCH:
        return _union_string_sets(map(_expand_sequence, value[1]))
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[3])
    if opcode in _REPEATS and value[1] <= _MAX_STRINGS:
        min_repeats, max_repeats, body = value
        return _union_string_sets(
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple[Any, Any]]) -> set[str] | None:
    return reduce(_concat_string_sets, (_expand_node(*node) for node in nodes), {""})


def _concat_string_sets(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads and tails and len(heads) * len(tails) <= _MAX_STRINGS:
        return {head + tail for head in heads for tail in tails}
    return None


def _union_string_sets(string_sets: Iterable[set[str] | None]) -> set[str] | None:
    string_sets = list(string_sets)
    if all(string_sets) and len(strings := set().union(*string_sets)) <= _MAX_STRINGS:
        return strings
    return None
