"""Find benchmark items in documents within a maximum word-level edit distance.

An item that allows ``k`` edits is split into ``k + 1`` segments. By the pigeonhole principle, any
matching passage contains at least one segment unchanged. A single Aho-Corasick pass searches for
all segments, and the window around each hit is verified with Myers' bit-parallel edit distance
(1999). No match within the threshold is missed.

Words are runs of letters and digits, compared in lower case; each Chinese or Japanese character
counts as a word. Items are broadcast in blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions.columns import backticked
from specimill.llm.texts import normalize_code_points, make_text_udf, readable
from specimill.scratch import materialize

# Kana and CJK unified ideographs, which are written without spaces.
_CJK_CHAR_RE = re.compile("([\u3040-\u30ff\u3400-\u9fff])")
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [("edits", pa.int32()), ("item_id", pa.int64())]
        + [(name, pa.int32()) for name in ("item_words", "first_word", "end_word")]
    )
)


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, error_percent: int = 20, block_chars: int = 2**22
) -> DataFrame:
    """Return ``doc_id`` and the ``matches`` in ``text`` per row, including duplicates and null ids.

    ``items`` has ``item_id`` and ``text``. An item matches if inserting, deleting or replacing at
    most ``error_percent`` of its words, rounded down, turns it into a passage of the document.
    Each match holds the minimum number of ``edits``, the ``item_id``, its length ``item_words``,
    and the zero-based span from ``first_word`` to ``end_word`` (exclusive). Ties go to the passage
    that ends first. Matches are sorted by edits, then item id.

    Documents and items with null text or no words never match. Items are deduplicated.
    Each block of ``block_chars`` item characters requires one pass over the documents.
    """
    matches_df = _with_matches(
        docs.select("doc_id", "text"), items, error_percent, block_chars
    )
    return matches_df.select("doc.doc_id", F.sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_percent: int = 20, block_chars: int = 2**22
) -> DataFrame:
    """Drop the rows of ``docs`` for which ``find_benchmark_items`` finds a match."""
    matches_df = _with_matches(docs, items, error_percent, block_chars)
    return matches_df.where(F.size("matches") == 0).select("doc.*")


def best_match(pattern: Sequence[str], words: Iterable[str]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a span of ``words``, and its end offset.

    Ties go to the earliest end. Myers' algorithm stores one column of the distance matrix as bit
    vectors: ``vp``/``vn`` mark positive/negative vertical deltas, and ``hp``/``hn`` horizontal ones.
    """
    word_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = word_masks.get(word, 0)
        diagonal = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(diagonal | vp), vp & diagonal
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        vp = (hn << 1 | ~(diagonal | hp << 1)) & full_mask
        vn = hp << 1 & diagonal & full_mask
    return best


class _Matcher:
    """Matcher for one block of items. Each task lazily builds the automaton of their segments."""

    def __init__(self, items: list[tuple[int | None, str]], error_percent: int):
        self._items = items
        self._error_percent = error_percent

    def _budget(self, word_count: int) -> int:
        return word_count * self._error_percent // 100

    @cached_property
    def _pieces(self) -> ahocorasick.Automaton:
        """Automaton mapping each segment to its items and their window extents around its end."""
        postings_by_segment = defaultdict(list)
        for item_index, (_, text) in enumerate(self._items):
            words = _normalize_words(text).split()
            max_edits = self._budget(len(words))
            boundaries = [
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in pairwise(boundaries) if words else ():
                posting = (item_index, end + max_edits, len(words) - end + max_edits)
                postings_by_segment[f" {' '.join(words[start:end])} "].append(posting)
        automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            automaton.add_word(segment, postings)
        automaton.make_automaton()
        return automaton

    def matches(self, text: str) -> list[tuple[int, int | None, int, int, int]]:
        normalized = _normalize_words(text)
        windows = self._windows(normalized) if len(self._pieces) else {}
        words = normalized.split() if windows else []
        results = []
        for item_index, spans in windows.items():
            item_id, item_text = self._items[item_index]
            item_words = _normalize_words(item_text).split()
            candidates = (
                (best_match(item_words, words[slice(*span)]), span[0])
                for span in _merged(spans)
            )
            edits, end = min((edits, start + end) for (edits, end), start in candidates)
            if edits <= self._budget(len(item_words)):
                passage = words[max(0, end - len(item_words) - edits) : end]
                _, length = best_match(item_words[::-1], reversed(passage))
                results.append((edits, item_id, len(item_words), end - length, end))
        return results

    def _windows(self, normalized: str) -> dict[int, set[tuple[int, int]]]:
        windows = defaultdict(set)
        char_offset = 0
        word_offset = 0
        for position, postings in self._pieces.iter(normalized):
            word_offset += normalized.count(" ", char_offset, position)
            char_offset = position
            for item_index, lookback, lookahead in postings:
                windows[item_index].add(
                    (max(0, word_offset - lookback), word_offset + lookahead)
                )
        return windows


def _merged(spans: set[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _normalize_words(text: str) -> str:
    code_points = normalize_code_points(text, str.isalnum)
    normalized = code_points.tobytes().decode("utf-32-le")
    if code_points.max() < ord("\u3040"):
        return normalized
    return " ".join(["", *_CJK_CHAR_RE.sub(r" \1 ", normalized).split(), ""])


def _iter_item_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield one or more blocks of distinct items, holding one partition on the driver at a time."""
    distinct_df = items.select(
        F.col("item_id").cast("long"), readable("text")
    ).distinct()
    block, char_count = [], 0
    for item_id, text in distinct_df.toLocalIterator():
        if char_count >= block_chars:
            yield block
            block, char_count = [], 0
        block.append((item_id, text))
        char_count += len(text) + 1
    yield block


def _with_matches(
    docs: DataFrame, items: DataFrame, error_percent: int, block_chars: int
) -> DataFrame:
    """Add ``matches``, nesting each input row in a ``doc`` struct to avoid name collisions."""
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be 0 to 99")
    spark = docs.sparkSession

    def match_block(block: list[tuple[int | None, str]]) -> Column:
        matcher = spark.sparkContext.broadcast(_Matcher(block, error_percent))
        return make_text_udf(
            spark, lambda text: matcher.value.matches(text), _MATCHES_TYPE
        )("doc.text")

    blocks = _iter_item_blocks(items, block_chars)
    matches_df = docs.select(F.struct(*map(backticked, docs.columns)).alias("doc"))
    matches_df = matches_df.withColumn("matches", match_block(next(blocks)))
    for block in blocks:
        matches_df = materialize(matches_df).withColumn(
            "matches", F.concat("matches", match_block(block))
        )
    return matches_df
