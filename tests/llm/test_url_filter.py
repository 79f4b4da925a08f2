"""Tests for the URL rules against reference SQL and the URL model on held-out hostnames.

All URLs are synthetic.
"""

import itertools

import pytest

from tests.llm.support import assert_equals_sql, table
from tests.support import assert_same_rows, collect_rows
from tillbook.llm.host_words import segment_hosts, viterbi
from tillbook.llm.queries import CRAWL_RULES
from tillbook.llm.url_examples import generate_url_examples
from tillbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    URL_RULES_SQL,
    Rule,
    fit_url_model,
    classify_urls,
)
from tillbook.operators.frames import create_small_df


def pages(spark, rows):
    return table(spark, list(rows), "page_id long, url string")


@pytest.fixture(scope="module")
def model(spark):
    texts_df = create_small_df(
        spark, [("The royal county of Middlesex",), (None,)], "text string"
    )
    return fit_url_model(generate_url_examples(spark), texts_df)


def test_viterbi_finds_minimum_cost_segmentation():
    costs = {"a": 3.0, "b": 3.1, "ab": 4.0, "ba": 3.5, "aba": 7.2, "bb": 9.0}

    def compute_cost(words):
        return sum(costs.get(word, 12 + 2 * len(word)) for word in words)

    for text in map("".join, itertools.product("abx", repeat=6)):
        split_points = (
            c for n in range(6) for c in itertools.combinations(range(1, 6), n)
        )
        segmentations = (
            [text[a:b] for a, b in zip((0, *points), (*points, 6))]
            for points in split_points
        )
        actual = viterbi(text, costs)
        assert "".join(actual) == text
        assert compute_cost(actual) == pytest.approx(
            min(map(compute_cost, segmentations))
        )


def test_segments_hosts_of_any_length(spark):
    expected = {
        "cheappills" * 2000: ["cheap", "pills"] * 2000,
        "q" * 300 + "pillscheap.net": ["q" * 300, "pills", "cheap", "net"],
        "10.0.0.1": [],
    }
    word_costs = [("cheap", 4.0), ("pills", 5.0), ("pills", 99.0)]
    costs_df = create_small_df(spark, word_costs, "word string, cost double")
    hosts_df = table(spark, [(host,) for host in expected] * 2, "host string")
    assert dict(segment_hosts(hosts_df, costs_df).collect()) == expected


@pytest.mark.usefixtures("spread_out")
def test_url_components_and_rules_match_reference_sql(spark, model):
    hosts = [
        "org",
        "A.Example.ORG",
        "badexample.org",
        "xorg",
        "example.org:80",
        "É.com",
        "",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/12?x=/",
        "#/de/",
        "/de/a://b",
        "/fr/\n",
    ]
    urls = [f"http://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        "",
        "example.org/es/",
        "http://" + "a" * 50_000 + ".org/" + "b/" * 50_000,
    ]
    pages_df = pages(spark, enumerate(urls))
    assert_equals_sql(
        classify_urls(pages_df, model, CRAWL_RULES), URL_RULES_SQL, pages=pages_df
    )


def test_segments_and_classifies_compound_hostnames(spark, model):
    expected = {
        "royalcasinobets.net/": ("royal casino bets net", BLOCK),
        "cheappillsnow.net/": ("cheap pills now net", BLOCK),
        "qzkvj.net/poker/slots.html": ("qzkvj net", BLOCK),
        "middlesexcounty.net/": ("middlesex county net", ALLOW),
        "freemathbooks.net/": ("free math books net", ALLOW),
    }
    pages_df = pages(spark, enumerate(f"https://{address}" for address in expected))
    actual = collect_rows(
        classify_urls(pages_df, model)
        .orderBy("page_id")
        .select("host_words", "verdict")
    )
    assert [(" ".join(words), verdict) for words, verdict in actual] == list(
        expected.values()
    )


def test_rules_override_model_and_block_takes_precedence_on_ties(spark, model):
    rules = [Rule(BLOCK, "net", "/ab"), Rule(ALLOW, "a.net", "/")]
    rows = [
        (1, "http://casino.a.net/"),
        (1, "http://casino.a.net/"),
        (None, "http://a.net/ab"),
    ]
    actual_df = classify_urls(pages(spark, [*rows, (2, None)]), model, rules)
    expected = [(1, "a.net/", ALLOW)] * 2 + [(None, "net/ab", BLOCK), (2, None, ALLOW)]
    assert_same_rows(
        collect_rows(actual_df.select("page_id", "rule", "verdict")), expected
    )


def test_empty_tables(spark):
    empty_df = table(spark, [], "page_id long, url string, blocked boolean")
    assert (
        classify_urls(empty_df, fit_url_model(empty_df, empty_df.select("url"))).count()
        == 0
    )
