"""Compile a regular expression into a Boolean trigram query that every matching text satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lower-case
ASCII. Non-ASCII characters and unsupported constructs are treated as wildcards, so a query may
return false positives but never false negatives.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded into its exact matches as long as there are at most this many.
MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())
# The result of analyzing a subpattern: the exact set of strings it matches, or otherwise a query.
_RegexInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or ``MATCH_ALL`` if no trigram is required."""
    return _to_query(_analyze_sequence(syntax.parse(pattern)))


def trigrams_in(query: Query) -> set[str]:
    """Return the trigrams whose posting lists the query reads."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    required, exact_strings = [], {""}
    for summary in (_analyze_node(*node) for node in nodes):
        if not isinstance(summary, set):
            required += [exact_strings, summary]
            exact_strings = {""}
        elif len(exact_strings) * len(summary) > MAX_EXACT_STRINGS:
            required.append(exact_strings)
            exact_strings = summary
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in summary
            }
    return (
        _all_of(map(_to_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_node(opcode, value) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL if value < 0x80:
            return {chr(value).lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            return _to_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyze_alternation(alternatives: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_to_query, alternatives))


def _to_query(summary: _RegexInfo) -> Query:
    if not isinstance(summary, set):
        return summary
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in summary
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
