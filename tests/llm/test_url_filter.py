"""Tests for allow/block list rules on handcrafted URLs and for rule mining against brute force."""

import random
from itertools import combinations

import pytest

from sojourn.llm import corpus
from sojourn.llm.url_filter import apply_listed_rules, classify_urls, mine_rules
from tests.llm.helpers import (
    assert_clashing_columns_kept,
    assert_same,
    with_clashing_columns,
)

EXAMPLE_SCHEMA = "url string, unwanted boolean"


def make_pages(spark, urls):
    return with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "x" * 100_000
    cases = [
        (
            "http://A.Example.COM/en/1?x=/de/",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "a://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/#top", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://b.net/es/", "example.com", "", None, None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
        ("http://internet/fr/", "internet", "/fr/", None, None),
        ("http://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
        (f"http://É.net{long_path}", "É.net", long_path, "net/es/", "block"),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ] * 2
    result = apply_listed_rules(
        make_pages(spark, [case[0] for case in cases]),
        corpus.create_url_rules_df(spark),
    ).collect()
    assert_same(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in result], cases
    )
    assert_clashing_columns_kept(result)


def test_mines_minimal_high_confidence_rules(spark):
    rng, examples, baskets = random.Random(0), [], []
    for i in range(400):
        site = rng.choice(["casino", "news", "shop", "blog"])
        topic = rng.choice(["free", "a", "b"])
        unwanted = (
            site == "casino" or (site, topic) == ("shop", "free") or rng.random() < 0.05
        )
        examples.append((f"https://{site}.org/{topic}/{i}", unwanted))
        baskets.append(({f"host:{site}", "host:org", f"path:{topic}"}, unwanted))
    confident_rules = {}
    for tokens in {
        c for b, _ in baskets for n in (1, 2, 3) for c in combinations(sorted(b), n)
    }:
        labels = [unwanted for basket, unwanted in baskets if basket.issuperset(tokens)]
        if sum(labels) >= 5 and sum(labels) >= 0.9 * len(labels):
            confident_rules[tokens] = sum(labels), pytest.approx(
                sum(labels) / len(labels)
            )
    expected = {
        rule: metrics
        for rule, metrics in confident_rules.items()
        if not any(set(other) < set(rule) for other in confident_rules)
    }

    edge_cases = [examples[0], (None, False), ("https://news.org/", None)]
    rules_df = mine_rules(spark.createDataFrame(examples + edge_cases, EXAMPLE_SCHEMA))
    assert {
        tuple(r.tokens): (r.support, r.confidence) for r in rules_df.collect()
    } == expected
    assert set(expected) == {("host:casino",), ("host:shop", "path:free")}

    cases = [
        ("http://my-casino.example.org/", "block", "host:casino"),
        ("http://shop.example.org/get/FREE", "block", "host:shop path:free"),
        ("http://free.example.org/shop", "allow", None),
        ("http://casino.example.com/", "allow", "host:casino"),
        ("http://news.example.net/es/", "block", None),
        (None, "allow", None),
    ]
    pages_df = make_pages(spark, [case[0] for case in cases])
    result = classify_urls(
        pages_df, corpus.create_url_rules_df(spark), rules_df
    ).collect()
    assert_same([(row.url, row.verdict, row.mined_rule) for row in result], cases)
    assert_clashing_columns_kept(result)


def test_many_shared_tokens_each_produce_a_rule(spark):
    query = "&".join(f"key{i}x" for i in range(500))
    examples = [(f"http://a.org/{i}?{query}", True) for i in range(5)]
    rules_df = mine_rules(
        spark.createDataFrame([*examples, ("http://a.org/", False)], EXAMPLE_SCHEMA)
    )
    assert [(len(r.tokens), r.token[:9]) for r in rules_df.collect()] == [
        (1, "query:key")
    ] * 500
    pages_df = make_pages(spark, [f"http://b.org/?key{i}x" for i in range(500)])
    classified_df = classify_urls(pages_df, corpus.create_url_rules_df(spark), rules_df)
    assert [row.verdict for row in classified_df.collect()] == ["block"] * 500


def mine_path_rules(spark, baskets):
    rows = [
        (f"http:///{i}/{'/'.join(tokens)}", unwanted)
        for i, (tokens, unwanted) in enumerate(baskets)
    ]
    rules = mine_rules(spark.createDataFrame(rows, EXAMPLE_SCHEMA)).collect()
    assert all(rule.token in rule.tokens for rule in rules)
    return sorted(
        (tuple(t.removeprefix("path:") for t in r.tokens), r.support, r.confidence)
        for r in rules
    )


def test_low_confidence_tokens_combine_into_rules_in_long_urls(spark):
    tokens = [f"w{i:02}" for i in range(40)]
    baskets = [(tokens, True)] * 5 + [([token], False) for token in tokens]
    assert mine_path_rules(spark, baskets) == [
        (pair, 5, 1.0) for pair in combinations(tokens, 2)
    ]


@pytest.mark.parametrize("letters", ["abcdefghij", "abcdefghijklm"])
def test_mines_all_rules_from_long_urls_with_cooccurring_tokens(spark, letters):
    rng = random.Random(1)
    cooccurring = {"a": "x", "b": "y"}
    baskets = [(set(letters), True)] * 3
    for unwanted, density in [(True, 0.6)] * 15 + [(False, 0.4)] * 25:
        baskets.append(
            ({letter for letter in letters if rng.random() < density}, unwanted)
        )
    baskets = [
        (b | {cooccurring[token] for token in b & cooccurring.keys()}, label)
        for b, label in baskets
    ]
    vocabulary, expected = sorted(baskets[0][0]), []
    for tokens in (
        c for n in range(len(vocabulary)) for c in combinations(vocabulary, n + 1)
    ):
        labels = [unwanted for basket, unwanted in baskets if basket.issuperset(tokens)]
        support = sum(labels)
        confidence = sum(labels) / len(labels)
        subsumed = (set(rule) < set(tokens) for rule, *_ in expected)
        if support >= 5 and confidence >= 0.9 and not any(subsumed):
            expected.append((tokens, support, confidence))
    assert mine_path_rules(spark, baskets) == sorted(expected) != []


def test_handles_empty_tables(spark):
    mined_rules_df = mine_rules(spark.createDataFrame([], EXAMPLE_SCHEMA))
    listed_rules_df = corpus.create_url_rules_df(spark)
    assert (
        classify_urls(make_pages(spark, []), listed_rules_df, mined_rules_df).collect()
        == []
    )
    classified_df = classify_urls(
        make_pages(spark, ["http://example.net/es/"]),
        listed_rules_df.limit(0),
        mined_rules_df,
    )
    assert classified_df.first().verdict == "allow"
