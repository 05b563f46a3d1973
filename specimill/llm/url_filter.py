"""Allow or block URLs using listed rules, falling back to rules mined from labelled URLs.

A mined rule is a set of URL tokens that implies ``block``. FP-growth generates candidate itemsets
that are frequent among blocked URLs, which are then filtered by support and confidence over all
labelled URLs. Rules are matched through an inverted index keyed on each rule's rarest token, so a
URL is only checked against rules indexed by one of its own tokens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill.operators.grouping import broadcast_if_small
from specimill.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that typically indicate gambling, pornography, drug sales or unsolicited
# advertising.
UNWANTED_HOST_WORDS = tuple(
    "adult ads bet bets betting casino escort pills poker porn spam viagra xxx".split()
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKENS_PER_TRANSACTION = 9


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for mining rules of up to ``max_tokens`` tokens.

    A rule must match at least a ``min_support`` fraction of the blocked URLs and at least
    ``min_urls`` of them. At least ``min_confidence`` of the labelled URLs it matches must be
    blocked. Mining is exhaustive, so the cost per URL grows with its number of frequent tokens to
    the power of ``max_tokens``.
    """

    min_support: float = 0.005
    min_urls: int = 3
    min_confidence: float = 0.9
    max_tokens: int = 3


def create_listed_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Rows of ``host``, ``path`` and ``verdict``, from rules written like ``example.org/es/``."""
    rows = [(*rule.partition("/"), verdict) for rule, verdict in verdicts.items()]
    literals = [
        F.struct(*map(F.lit, (host, slash + path, verdict)))
        for host, slash, path, verdict in rows
    ]
    rules = F.array(*literals).cast(
        "array<struct<host:string,path:string,verdict:string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules))


def weak_labels(
    pages: DataFrame,
    listed_rules: DataFrame,
    unwanted_words: Sequence[str] = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Return each page's ``url`` with a heuristic ``verdict``, for mining without manual labels.

    A URL is labelled blocked if a listed rule blocks it or its host contains an unwanted word.
    """
    urls = _with_url_parts(pages.select("url"))
    is_unwanted = F.arrays_overlap(
        _words("host"), F.lit(list(unwanted_words)).cast("array<string>")
    )
    verdict = F.when(is_unwanted, BLOCK).otherwise(
        F.coalesce("listed.verdict", F.lit(ALLOW))
    )
    return urls.join(
        _match_longest_listed_rule(urls, listed_rules), ["host", "path"], "left"
    ).select("url", verdict.alias("verdict"))


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and ``verdict``, ignoring null verdicts.

    Each rule has ``tokens``, an index ``key``, ``support`` (a count of blocked rows) and
    ``confidence``. Rules subsumed by a more general rule are dropped. Input rows are not
    deduplicated.
    """
    baskets = materialize(
        _with_url_parts(
            labelled_urls.where(F.isnotnull("verdict")).select("url", "verdict")
        )
        .groupBy(_url_tokens().alias("basket"))
        .agg(
            F.count_if(F.col("verdict") == BLOCK).alias("blocked"),
            F.count("*").alias("urls"),
        )
    )
    blocked_count = baskets.agg(F.sum("blocked")).first()[0] or 0
    min_count = max(config.min_urls, config.min_support * blocked_count)
    frequent_tokens = _frequent_tokens(baskets, min_count)
    representatives = broadcast_if_small(
        frequent_tokens.where("token = leader").select("token", "token_urls")
    )

    candidates = (
        _frequent_itemsets(baskets, representatives, min_count, config.max_tokens)
        .select("tokens", F.explode("tokens").alias("token"))
        .join(representatives, "token")
        .groupBy("tokens")
        .agg(F.min(F.struct("token_urls", "token"))["token"].alias("key"))
    )
    rules = materialize(
        _join_matching_rules(baskets, materialize(candidates))
        .groupBy("tokens", "key")
        .agg(
            F.sum("blocked").alias("support"),
            F.expr("sum(blocked) / sum(urls) AS confidence"),
        )
        .where(
            (F.col("support") >= min_count)
            & (F.col("confidence") >= config.min_confidence)
        )
    )
    subsumed_rules = _join_matching_rules(
        rules.selectExpr("tokens AS basket"), rules
    ).where("basket != tokens")
    minimal_rules = rules.join(
        subsumed_rules.selectExpr("basket AS tokens"), "tokens", "left_anti"
    )
    return materialize(
        _expand_equivalent_tokens(minimal_rules, frequent_tokens, config.max_tokens)
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` per row.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#``, with A-Z
    lowercased. The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``.

    A listed rule matches its host and all subdomains, by path prefix. The longest match is
    returned as ``rule`` and sets the verdict; ties go to the longer host, then to ``block``.
    Otherwise a URL is blocked if any mined rule matches. The highest-confidence match is returned
    as ``mined_rule``.
    """
    urls = _with_url_parts(pages.select("page_id", "url"))
    baskets = (
        urls.select("host", "path", "query")
        .distinct()
        .withColumn("basket", _url_tokens())
    )
    best_rule = F.max(F.struct("confidence", "support", "tokens"))["tokens"]
    mined_matches = (
        _join_matching_rules(baskets, mined_rules)
        .groupBy("host", "path", "query")
        .agg(best_rule.alias("tokens"))
    )
    mined_verdict = F.when(F.isnull("tokens"), ALLOW).otherwise(BLOCK)
    return (
        urls.join(materialize(mined_matches), ["host", "path", "query"], "left")
        .join(_match_longest_listed_rule(urls, listed_rules), ["host", "path"], "left")
        .select(
            *("page_id", "host", "path", "listed.rule"),
            F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
            F.array_join("tokens", " ").alias("mined_rule"),
        )
    )


def _with_url_parts(rows: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, _UPPER, _UPPER.lower())
    return rows.withColumns({"host": host, "path": path, "query": query})


def _words(part: str) -> Column:
    return F.regexp_extract_all(F.lower(part), F.lit(_TOKEN_PATTERN), 0)


def _url_tokens() -> Column:
    """Return a URL's distinct tokens, each prefixed with its URL part, like ``host:casino``."""

    def tokenize_part(part: str) -> Column:
        return F.transform(_words(part), lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.sort_array(
        F.array_distinct(F.concat(*map(tokenize_part, ("host", "path", "query"))))
    )


def _match_longest_listed_rule(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the longest rule and its verdict as ``listed``, per matched ``host`` and ``path``."""
    rules = listed_rules.where("host IS NOT NULL AND verdict IS NOT NULL").selectExpr(
        "host AS domain", "coalesce(path, '') AS prefix", "verdict"
    )
    (max_labels,) = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()
    domains = [
        F.substring_index("host", ".", -count)
        for count in range(1, (max_labels or 1) + 1)
    ]
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    return materialize(
        urls.select(
            "host",
            "path",
            F.explode(F.array_distinct(F.array(*domains))).alias("domain"),
        )
        .join(broadcast_if_small(rules), "domain")
        .where(F.col("path").startswith(F.col("prefix")))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("listed"))
    )


def _frequent_tokens(baskets: DataFrame, min_count: float) -> DataFrame:
    """Find tokens that occur in at least ``min_count`` blocked URLs.

    Return each ``token``, its total URL count (``token_urls``) and its representative (``leader``).
    Tokens that occur in exactly the same URLs, such as those of a long fixed path, yield
    equivalent rules. Only the smallest, their representative, needs to be mined.
    """
    tokens = materialize(
        baskets.withColumn("digest", F.xxhash64("basket"))
        .withColumn("token", F.explode("basket"))
        .groupBy("token")
        .agg(
            F.sum("blocked").alias("token_blocked"),
            F.sum("urls").alias("token_urls"),
            F.bit_xor("digest").alias("places"),
        )
        .where(F.col("token_blocked") >= min_count)
    )
    representatives = tokens.groupBy("places").agg(F.min("token").alias("leader"))
    return materialize(
        tokens.join(representatives, "places").select("token", "token_urls", "leader")
    )


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame, max_tokens: int
) -> DataFrame:
    """Expand rules over representative tokens into every combination of equivalent tokens."""
    equivalent_tokens = broadcast_if_small(frequent_tokens.select("leader", "token"))

    def substitute(token: Column) -> Column:
        return F.when(token == F.col("leader"), F.col("token")).otherwise(token)

    for position in range(max_tokens):
        rules = (
            rules.withColumn("leader", F.get("tokens", position))
            .join(equivalent_tokens, "leader", "left")
            .withColumns(
                {
                    "tokens": F.transform("tokens", substitute),
                    "key": substitute(F.col("key")),
                }
            )
            .drop("leader", "token")
        )
    return rules.withColumn("tokens", F.sort_array("tokens"))


def _split_transactions(rows: DataFrame, max_tokens: int) -> DataFrame:
    """Split each row's ``tokens`` into short transactions in the ``items`` column.

    FP-growth enumerates every subset of a frequent transaction, so long ones are infeasible.
    Tokens are split into slices, and each combination of ``max_tokens`` slices becomes a
    transaction, so any ``max_tokens`` tokens still co-occur at least once.
    """
    slice_size = max(1, _TOKENS_PER_TRANSACTION // max_tokens)
    num_slices = F.greatest(
        F.ceil(F.size("tokens") / slice_size).cast("int"), F.lit(max_tokens)
    )
    slice_tokens = F.slice("tokens", F.col("slice") * slice_size + 1, slice_size)
    rows = rows.withColumns(
        {"slice": F.lit(-1), "items": F.array().cast("array<string>")}
    )
    for remaining in range(max_tokens, 0, -1):
        next_slice = F.explode(F.sequence(F.col("slice") + 1, num_slices - remaining))
        rows = rows.withColumn("slice", next_slice).withColumn(
            "items", F.concat("items", slice_tokens)
        )
    return rows


def _frequent_itemsets(
    baskets: DataFrame, representatives: DataFrame, min_count: float, max_tokens: int
) -> DataFrame:
    """Find all itemsets of up to ``max_tokens`` tokens in at least ``min_count`` blocked URLs.

    The result may also include itemsets below that threshold.
    """
    weighted_transactions = (
        baskets.where("blocked > 0")
        .withColumn("digest", F.xxhash64("basket"))
        .select("digest", "blocked", F.explode("basket").alias("token"))
        .join(representatives, "token")
        .groupBy("digest", "blocked")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .transform(_split_transactions, max_tokens)
    )
    # FP-growth does not support weights, so replicate baskets, in chunks of 1000 to avoid skew.
    transactions = materialize(
        weighted_transactions.selectExpr(
            "items", "blocked", "explode(sequence(0, blocked - 1, 1000)) AS done"
        )
        .repartition(baskets.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "explode(array_repeat(items, int(least(1000, blocked - done)))) AS items"
        )
    )
    count = transactions.count()
    if not count:
        return transactions.toDF("tokens")
    model = FPGrowth(minSupport=min(1.0, max(0.0, min_count - 0.5) / count)).fit(
        transactions
    )
    itemsets = model.freqItemsets.where(F.size("items") <= max_tokens)
    return itemsets.select(F.sort_array("items").alias("tokens"))


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to every rule whose ``tokens`` are a subset of it."""
    return (
        baskets.withColumn("key", F.explode("basket"))
        .join(broadcast_if_small(rules), "key")
        .where(F.forall("tokens", lambda token: F.array_contains("basket", token)))
    )
