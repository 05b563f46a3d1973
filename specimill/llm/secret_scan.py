"""Detect and redact credentials using a trigram inverted index.

Each rule's regex is compiled to a Boolean trigram query. Postings are stored as bitmaps over 64
consecutive ids, so queries are evaluated with bitwise operations and no posting list grows with the
corpus. A regex runs only on the candidate documents that match its query; a regex with no required
trigrams runs on every document. Only built-in Spark functions are used.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions.columns import backticked, bind_once
from specimill.llm.trigram_query import MATCH_ALL, build_trigram_query
from specimill.operators.grouping import broadcast_if_small
from specimill.scratch import materialize

_SPANS_TYPE = "array<struct<start:int,rule:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    The rule's spans are its leftmost non-overlapping matches, excluding those whose
    ``measured_group`` is shorter than ``least_length`` characters.
    """

    kind: str
    pattern: str
    measured_group: int = 0
    least_length: int = 1


# Values assigned to sensitive names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        measured_group=2,
        least_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Credentials with a fixed, publicly documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github_token", "gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Return a ``bitmap`` per ``trigram`` and ``shard`` of the ids whose ``text`` has the trigram.

    A trigram is three consecutive ASCII characters, lowercased. A full index can be saved and reused
    with any rules; one restricted to ``allowlist`` supports only rules that need no other trigrams.
    """
    lowercased = docs.select(
        _doc_shard().alias("shard"),
        _doc_bitmask().alias("bit"),
        F.lower("text").cast("binary").alias("bytes"),
    )
    trigrams = lowercased.selectExpr(
        "*", "explode(sequence(1, greatest(1, length(bytes) - 2))) AS place"
    ).selectExpr(
        "shard", "bit", "CAST(substring(bytes, place, 3) AS string) AS trigram"
    )
    trigram = F.col("trigram")
    should_index = (
        trigram.rlike(r"\p{ASCII}{3}")
        if allowlist is None
        else trigram.isin(sorted(allowlist))
    )
    return (
        trigrams.where(should_index)
        .groupBy("trigram", "shard")
        .agg(F.bit_or("bit").alias("bitmap"))
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` in ``text`` per row, even for duplicate or null ids.

    Each span has zero-based ``start`` and exclusive ``end`` offsets in code points, a ``rule`` index
    and the rule's ``kind``. Spans are sorted by start, then rule. Null text yields no spans.
    ``index`` must come from ``build_trigram_index`` on the same documents. If omitted, an index is
    built for the given rules.
    """
    return _with_spans(docs.select("doc_id", "text"), rules, index).select(
        "doc.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and all other columns are preserved. Null text stays null.
    """
    text, spans = F.col("doc.text"), F.col("spans")
    redacted = F.when(
        F.size(spans) > 0, _redact_spans(text, spans, placeholder)
    ).otherwise(text)
    return _with_spans(docs, rules, index).select(
        [
            (redacted if name == "text" else F.col("doc")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _doc_shard() -> Column:
    return F.expr("shiftright(coalesce(CAST(doc_id AS long), 0L), 6)")


def _doc_bitmask() -> Column:
    return F.expr("shiftleft(1L, CAST(coalesce(doc_id, 0) & 63 AS int))")


def _candidate_bitmaps(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each ``shard`` with ``admitted``, an array of one candidate bitmap per rule."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    index = build_trigram_index(docs, trigrams) if index is None else index

    def get_postings(trigram: str) -> _Bitmap:
        return _Bitmap(F.coalesce(F.col("postings")[trigram], F.lit(0)))

    bitmaps = [
        F.lit(0) if query == MATCH_ALL else query.evaluate(get_postings).bits
        for query in queries
    ]
    return (
        index.where(F.col("trigram").isin(trigrams))
        .groupBy("shard")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
        .select("shard", F.array(*bitmaps).cast("array<long>").alias("admitted"))
        .where(F.exists("admitted", lambda bits: bits != 0))
    )


@dataclass(frozen=True)
class _Bitmap:
    bits: Column

    def __and__(self, other: _Bitmap) -> _Bitmap:
        return _Bitmap(self.bits.bitwiseAND(other.bits))

    def __or__(self, other: _Bitmap) -> _Bitmap:
        return _Bitmap(self.bits.bitwiseOR(other.bits))


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each row's ``spans``, with the row nested in ``doc`` to avoid column name collisions."""

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        text = F.col("doc.text")
        matches_query = F.col("admitted")[rule_index].bitwiseAND(F.col("bit")) != 0
        is_candidate = (
            F.lit(build_trigram_query(rule.pattern) == MATCH_ALL) | matches_query
        )
        return F.when(
            is_candidate,
            F.when(text.rlike(rule.pattern), _find_rule_spans(text, rule_index, rule)),
        )

    rule_spans = [
        F.array().cast(_SPANS_TYPE),
        *(apply_rule(*entry) for entry in enumerate(rules)),
    ]
    row_struct = F.struct(*map(backticked, docs.columns))
    return (
        docs.select(
            row_struct.alias("doc"),
            _doc_shard().alias("shard"),
            _doc_bitmask().alias("bit"),
        )
        .join(
            broadcast_if_small(materialize(_candidate_bitmaps(docs, rules, index))),
            "shard",
            "left",
        )
        .select(
            "doc",
            F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans)))).alias(
                "spans"
            ),
        )
    )


def _find_rule_spans(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Compute a rule's spans by summing gap and match lengths, as Spark returns no match offsets."""

    def get_group_lengths(group: int) -> Column:
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), group)
        return F.transform(matches, lambda match: F.length(match))

    def build_spans(match_lengths: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(match_lengths))
        offset_deltas = F.zip_with(
            gaps, match_lengths, lambda gap, length: F.length(gap) + length
        )
        return F.zip_with(
            _prefix_scan(offset_deltas, operator.add),
            match_lengths,
            lambda end, length: F.struct(
                end - length, F.lit(rule_index), end, F.lit(rule.kind)
            ),
        ).cast(_SPANS_TYPE)

    valid_spans = F.zip_with(
        bind_once(get_group_lengths(0), build_spans),
        get_group_lengths(rule.measured_group),
        lambda span, group_length: F.when(group_length >= rule.least_length, span),
    )
    return F.array_compact(valid_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array with a Hillis-Steele scan.

    Appending to an accumulator would copy the array for every element, which is too slow for texts
    with many secrets.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def run_scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial)).cast("int")),
            initial,
            scan_step,
        )

    return bind_once(values, run_scan)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with ``placeholder``, slicing in UTF-32 for constant-time offset lookups."""

    def build_redacted_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substr(context["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), segment), "UTF-32"
            )

        def redact_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(context["covered"], i - 1), F.lit(0))
            starts_new_range = span["start"] >= previous_end
            return F.when(
                starts_new_range,
                F.concat(slice_text(previous_end, span["start"]), F.lit(placeholder)),
            )

        suffix = slice_text(F.element_at(context["covered"], -1), F.length(text))
        return F.concat_ws("", F.transform(spans, redact_segment), suffix)

    max_ends = _prefix_scan(spans["end"], F.greatest)
    return bind_once(
        F.struct(F.encode(text, "UTF-32").alias("wide"), max_ends.alias("covered")),
        build_redacted_text,
    )
