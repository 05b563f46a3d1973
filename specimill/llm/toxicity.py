"""Score text toxicity using fuzzy lexicon matches weighted by context.

The lexicon is a seed list plus the abusive words and stems learned by ``toxicity_training``.
A *hit* pairs a word with one of its closest terms, as found by ``lexicon``. A hit's strength
(``force``) is reduced in quotations and reported speech, and doubled when it addresses the reader.
The score is a logistic function of the hits and text length, with a learned weight for each term
and edit distance.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from specimill.llm.lexicon import LexiconAutomaton, Term
from specimill.llm.texts import make_text_udf

# Common English insults, used even when no labeled data is available.
SEED_TERMS = tuple(
    """asshole bastard bitch cretin dickhead dumbass idiot imbecile jackass moron scumbag shithead
    slut stupid whore""".split()
)
# Cue words for direct address and reported speech.
_SECOND_PERSON_WORDS = frozenset("you your you're youre yourself ur".split())
_REPORTED_SPEECH_WORDS = frozenset(
    "said says called wrote shouted quoted word term slur insult".split()
)
# Maps leetspeak characters to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_WORD_RE = re.compile(r"\$?[^\W_]+(?:[@$!*]+[^\W_]+)*")
_OPENING_QUOTE_RE = re.compile(r"[(\[]?[\"'“‘„«]")
_CLOSING_QUOTE_RE = re.compile(r"[\"'”’“»][.,;:!?)\]]{0,3}$")
_QUOTE_WINDOW, _CUE_WINDOW = 12, 4
_QUOTED_SHARE = 0.2
_REPORTED_SHARE = 0.5
_ADDRESSED_FORCE = 2.0

# Priors used before training: the log odds with no hits, and seed term weights by edit distance.
_PRIOR_BIAS = -4.0
_SEED_WEIGHTS = (5.5, 4.0, 3.0)

_CACHED_TOKENS, _LONGEST_CACHED = 2**18, 32
_PREDICTION_TYPE = pa.struct(
    [("score", pa.float64()), ("words", pa.list_(pa.string()))]
)


class TermHit(NamedTuple):
    """A matched word with its term index, edit distance and combined strength over occurrences."""

    word: str
    term: int
    edits: int
    force: float


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, their ``weights`` by edit distance, and words excluded from fuzzy matching.

    Longer texts have more spurious hits, which a negative ``length_weight`` compensates for.
    """

    terms: tuple[Term, ...]
    weights: np.ndarray
    bias: float = _PRIOR_BIAS
    length_weight: float = 0.0
    ordinary_words: frozenset[str] = frozenset()

    @classmethod
    def of_seeds(cls, seeds: Sequence[str] = SEED_TERMS) -> ToxicityModel:
        """Build a model from seed terms alone, without labeled data."""
        weights = np.tile(_SEED_WEIGHTS, (len(seeds), 1))
        return cls(tuple(lexicon_term(seed, is_stem=False) for seed in seeds), weights)

    def evidence(self, text: str) -> tuple[float, list[TermHit]]:
        """Return the text's log-scaled length and its hits. Repeated words count sublinearly."""
        tokens = text.lower().split()
        cached_lookup = self._matches_of
        uncached_lookup = self._matches_of.__wrapped__
        token_matches = {
            token: matches
            for token in set(tokens)
            if (
                matches := (
                    cached_lookup(token)
                    if len(token) <= _LONGEST_CACHED
                    else uncached_lookup(token)
                )
            )
        }
        strengths = defaultdict(list)
        for position in (
            [i for i, token in enumerate(tokens) if token in token_matches]
            if token_matches
            else ()
        ):
            strength = _context_strength(tokens, position)
            for match in token_matches[tokens[position]]:
                strengths[match].append(strength)
        hits = [
            TermHit(*match, max(values) * math.sqrt(len(values)))
            for match, values in strengths.items()
        ]
        return math.log1p(len(tokens) / 100), hits

    def judge(self, text: str) -> tuple[float, list[str]]:
        """Return the text's toxicity score and the words that at least double its odds."""
        log_length, hits = self.evidence(text)
        contributions: Counter[str] = Counter()
        for hit in hits:
            contributions[hit.word] += self.weights[hit.term, hit.edits] * hit.force
        log_odds = self.bias + self.length_weight * log_length + contributions.total()
        return float(logistic(log_odds)), [
            word for word in contributions if contributions[word] >= math.log(2)
        ]

    @cached_property
    def _matches_of(self) -> Callable[[str], tuple[tuple[str, int, int], ...]]:
        automaton = LexiconAutomaton(self.terms)
        ordinary_words = self.ordinary_words

        @lru_cache(maxsize=_CACHED_TOKENS)
        def match_token(token: str) -> tuple[tuple[str, int, int], ...]:
            matches = []
            for word in extract_words(token):
                if distances := automaton.lookup(word):
                    edits = 0 if word in ordinary_words else min(distances.values())
                    matches += [
                        (word, term, edits)
                        for term in distances
                        if distances[term] == edits
                    ]
            return tuple(matches)

        return match_token


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the flagged ``words`` for each row.

    The score depends only on the full ``text``; null or empty text is scored from the bias alone.
    Duplicate rows and rows with a null id are scored like any other.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(replace(model))
    predict_udf = make_text_udf(
        docs.sparkSession, lambda text: model_bc.value.judge(text), _PREDICTION_TYPE
    )
    return docs.select("doc_id", predict_udf("text").alias("it")).select(
        "doc_id", "it.*"
    )


def lexicon_term(text: str, is_stem: bool) -> Term:
    """Build a term whose maximum edit distance depends on its length.

    Short terms allow no edits because they would match too many ordinary words. Stems are even more
    prone to false positives, so their length threshold is higher.
    """
    max_edits = int(len(text) >= 8) if is_stem else (len(text) >= 5) + (len(text) >= 9)
    return Term(text, is_stem, max_edits)


def extract_words(token: str) -> list[str]:
    """Split a whitespace-delimited token into words, dropping punctuation and decoding leetspeak."""
    if token.isalpha():
        return [token]
    return [
        word.translate(_LEETSPEAK_TABLE)
        for word in _WORD_RE.findall(token)
        if not word.isdigit()
    ]


def _context_strength(tokens: list[str], position: int) -> float:
    preceding = [
        token.strip(".,;:!?")
        for token in tokens[max(0, position - _CUE_WINDOW) : position]
    ]
    strength = _QUOTED_SHARE if _is_quoted(tokens, position) else 1.0
    if not _REPORTED_SPEECH_WORDS.isdisjoint(preceding):
        strength *= _REPORTED_SHARE
    return (
        _ADDRESSED_FORCE
        if strength == 1 and not _SECOND_PERSON_WORDS.isdisjoint(preceding)
        else strength
    )


def _is_quoted(tokens: list[str], position: int) -> bool:
    """Return whether the token is enclosed by quotes within ``_QUOTE_WINDOW`` tokens on each side."""
    for i in range(position, max(-1, position - _QUOTE_WINDOW), -1):
        if i < position and _CLOSING_QUOTE_RE.search(tokens[i]):
            return False
        if _OPENING_QUOTE_RE.match(tokens[i]):
            return any(
                map(
                    _CLOSING_QUOTE_RE.search,
                    tokens[position : position + _QUOTE_WINDOW],
                )
            )
    return False


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to a probability."""
    return (1 + np.tanh(log_odds / 2)) / 2
