"""Fuzzy lexicon lookup using a Levenshtein automaton over a trie.

Each automaton state is the set of trie nodes reachable from the input read so far, with the minimum
edit distance to each. States are built lazily and cached, so once the cache is warm a lookup costs
one transition per character, and most words are rejected after a few characters.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched, chain

_MAX_CACHED_STATES = 200_000
_DEAD, _START = 0, 1

type _Matches = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class Term:
    """Matches a word, or its prefix if ``is_stem``, within ``max_edits`` of ``letters``."""

    letters: str
    is_stem: bool = False
    max_edits: int = 0


@dataclass(slots=True)
class _TrieNode:
    """A trie node. ``budget`` is the largest ``max_edits`` of any term in its subtree."""

    children: dict[str, int] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    budget: int = 0


class LexiconAutomaton:
    """Matches words to terms by edit distance. Nodes and states are identified by index."""

    def __init__(self, terms: Sequence[Term]):
        self._terms, self._trie = terms, [_TrieNode()]
        for term_id, term in enumerate(terms):
            path = [self._trie[0]]
            for char in term.letters:
                if char not in path[-1].children:
                    path[-1].children[char] = len(self._trie)
                    self._trie.append(_TrieNode())
                path.append(self._trie[path[-1].children[char]])
            path[-1].terms.append(term_id)
            for node in path:
                node.budget = max(node.budget, term.max_edits)
        self._forget_states()

    def lookup(self, word: str) -> dict[int, int]:
        """Return the edit distance of each matching term, keyed by term index."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget_states()
        state, matches = _START, self._stems[_START]
        for char in word:
            transitions = self._moves[state]
            if char not in transitions:
                transitions[char] = self._step(state, char)
            if (state := transitions[char]) == _DEAD:
                break
            matches += self._stems[state]
        matches += self._words[state]
        return dict(sorted(matches, reverse=True)) if matches else {}

    def _forget_states(self) -> None:
        # Indexed by state: packed (node, edits) pairs, transitions, stem matches and word matches.
        self._states: list[bytes] = []
        self._moves: list[dict[str, int]] = []
        self._stems: list[_Matches] = []
        self._words: list[_Matches] = []
        self._numbers: dict[bytes, int] = {}
        initial_edits: dict[int, int] = {}
        self._reach(initial_edits, 0, 0)
        self._state_of({})
        self._state_of(initial_edits)

    def _step(self, state: int, char: str) -> int:
        edits_by_node: dict[int, int] = {}
        for node_id, edits in batched(array("I", self._states[state]), 2):
            node = self._trie[node_id]
            if char in node.children:
                self._reach(edits_by_node, node.children[char], edits)
            if edits < node.budget:
                for next_node_id in (node_id, *node.children.values()):
                    self._reach(edits_by_node, next_node_id, edits + 1)
        return self._state_of(edits_by_node)

    def _reach(self, edits_by_node: dict[int, int], node_id: int, edits: int) -> None:
        """Add a node and the descendants reachable by deletions within the edit budget."""
        node = self._trie[node_id]
        if edits < edits_by_node.get(node_id, node.budget + 1):
            edits_by_node[node_id] = edits
            if edits < node.budget:
                for child_id in node.children.values():
                    self._reach(edits_by_node, child_id, edits + 1)

    def _state_of(self, edits_by_node: dict[int, int]) -> int:
        packed = array("I", chain(*sorted(edits_by_node.items()))).tobytes()
        if packed not in self._numbers:
            matches = [
                (term_id, edits)
                for node_id, edits in edits_by_node.items()
                for term_id in self._trie[node_id].terms
                if edits <= self._terms[term_id].max_edits
            ]
            self._numbers[packed] = len(self._states)
            self._states.append(packed)
            self._moves.append({})
            self._stems.append(tuple(m for m in matches if self._terms[m[0]].is_stem))
            self._words.append(
                tuple(m for m in matches if not self._terms[m[0]].is_stem)
            )
        return self._numbers[packed]
