"""Test URL rule matching and rule mining against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa

from specimill.llm import queries
from specimill.llm.url_filter import (
    MiningConfig,
    classify_urls,
    create_listed_rules,
    mine_rules,
    weak_labels,
)
from tests.llm.samples import make_dataframe, read_table_rows, normalize_row_order

PAGES_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string())])
LABELLED_URLS_SCHEMA = pa.schema([("url", pa.string()), ("verdict", pa.string())])


def reference_parse_url(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.partition('/')[0]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def make_labelled_urls():
    rng = random.Random(8)
    for _ in range(600):
        host = rng.choice(["win", "news", "shop", "free"])
        tld = rng.choice("abc")
        page = rng.choice(["cash", "home", "gift"])
        is_blocked = (
            host == "win" or (host, page) == ("free", "cash") or rng.random() < 0.1
        )
        tokens = (f"host:{tld}", f"host:{host}", f"path:{page}")
        yield f"http://{host}.{tld}/{page}", "block" if is_blocked else "allow", tokens


def mine_reference_rules(rows, min_support):
    totals, support = Counter(), Counter()
    for _, verdict, tokens in rows:
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        ]
        totals.update(itemsets)
        support.update(itemsets if verdict == "block" else [])
    strong_rules = {
        rule
        for rule, count in support.items()
        if count >= min_support and count / totals[rule] >= 0.9
    }
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]
    return sorted(
        (rule, support[rule], support[rule] / totals[rule]) for rule in minimal_rules
    )


def collect_rules(rules_df):
    return sorted(
        (tuple(row.tokens), row.support, row.confidence) for row in rules_df.collect()
    )


def test_mined_rules_match_brute_force(scattered_spark):
    rows = list(make_labelled_urls())
    labelled_df = make_dataframe(
        scattered_spark,
        [*rows, (None, "block"), ("http://win.a/", None)],
        LABELLED_URLS_SCHEMA,
    )
    mined_df = mine_rules(labelled_df, MiningConfig(min_urls=5))
    assert collect_rules(mined_df) == mine_reference_rules(rows, 5)

    urls = [
        "x://free.z/more/CASH",
        "x://free.z/home",
        "x://z/win",
        "x://win.z/ok",
        "x://win.z/",
    ]
    listed_df = create_listed_rules(scattered_spark, {"z/ok": "allow"})
    classified_df = classify_urls(
        make_dataframe(scattered_spark, enumerate(urls), PAGES_SCHEMA),
        listed_df,
        mined_df,
    )
    assert [
        (row.verdict, row.mined_rule) for row in sorted(classified_df.collect())
    ] == [
        ("block", "host:free path:cash"),
        ("allow", None),
        ("allow", None),
        ("allow", "host:win"),
        ("block", "host:win"),
    ]


def make_labelled_url(segments, verdict):
    return (
        f"x:///{'/'.join(segments)}",
        verdict,
        [f"path:{segment}" for segment in segments],
    )


def test_mines_rules_from_least_informative_tokens_of_long_urls(spark):
    segments = [f"part{i:02}" for i in range(32)]
    rule_segments = [segments[1], segments[17], segments[31]]
    rows = [make_labelled_url(segments, "block")] * 5
    rows += [
        make_labelled_url(sorted({*segments} - {omitted}), "allow")
        for omitted in rule_segments
    ] * 5
    rows += [
        make_labelled_url([segment], "allow")
        for segment in segments + rule_segments * 20
    ]
    expected = mine_reference_rules(rows, 3)
    assert expected == [(tuple(f"path:{segment}" for segment in rule_segments), 5, 1.0)]
    assert (
        collect_rules(mine_rules(make_dataframe(spark, rows, LABELLED_URLS_SCHEMA)))
        == expected
    )


def test_mining_groups_tokens_that_always_cooccur(spark):
    left, right = ["a", "m", "z"], ["b", "y"]
    short_examples = [(left + right, "block"), (left, "allow"), (right, "allow")] * 4
    shared_segments = [f"part{i}" for i in range(3000)]
    rows = [
        make_labelled_url(segments + shared_segments, verdict)
        for segments, verdict in short_examples
    ]
    expected = mine_reference_rules(
        [make_labelled_url(*example) for example in short_examples], 3
    )
    mined_df = mine_rules(make_dataframe(spark, rows, LABELLED_URLS_SCHEMA))
    assert len(expected) == len(left) * len(right)
    assert collect_rules(mined_df) == expected
    assert all(row.key in row.tokens for row in mined_df.collect())


def test_classifies_edge_case_urls(spark):
    long_url = "http://casino.net/" + "/".join(f"part{i}" for i in range(300))
    urls = [
        None,
        "",
        "example.org/es/",
        "http://example.org",
        "HTTP://Example.ORG/es/1?a=/b#c",
    ]
    urls += [
        "a://notexample.org/es/",
        "a://example.org/en/12",
        "a://example.org/ES/",
        "://org/",
    ]
    urls += [
        "a://É.com/de/\nx",
        "a://x.com?/de/",
        "a://x.com:80/de/",
        "a://h/b://x.com/de/",
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[6]), *[(99, long_url)] * 40]
    pages_df = make_dataframe(spark, rows, PAGES_SCHEMA)
    listed_df = create_listed_rules(spark, queries.URL_RULES)
    results = classify_urls(
        pages_df, listed_df, mine_rules(weak_labels(pages_df, listed_df))
    ).collect()
    assert normalize_row_order(row[:4] for row in results) == normalize_row_order(
        (page_id, *reference_parse_url(url)) for page_id, url in rows
    )
    for row in results:
        fallback_verdict = "block" if row.page_id == 99 else "allow"
        assert row.verdict == queries.URL_RULES.get(row.rule, fallback_verdict)


def test_empty_tables(spark):
    pages_df = make_dataframe(spark, [], PAGES_SCHEMA)
    listed_df = create_listed_rules(spark, {})
    assert (
        classify_urls(
            pages_df, listed_df, mine_rules(weak_labels(pages_df, listed_df))
        ).collect()
        == []
    )


def test_url_verdicts_query_matches_reference(spark, corpus):
    pages = read_table_rows(corpus, "pages", "page_id", "url")
    results = queries.url_verdicts(spark, corpus).collect()
    expected = [(page_id, *reference_parse_url(url)) for page_id, url in pages]
    assert normalize_row_order(row[:4] for row in results) == normalize_row_order(
        expected
    )
    assert all(
        row.verdict == queries.URL_RULES[row.rule] for row in results if row.rule
    )
    assert {row.verdict for row in results if not row.rule} == {"allow", "block"}
