"""URL filter tests. All hosts and URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from tests.compare import only, records, values
from tests.llm.texts import row_multiset, with_conflicting_columns
from tidemark.llm.inputs import read_corpus
from tidemark.llm.queries import URL_RULES, classify_urls
from tidemark.llm.url_filter import Rule, lexical_features, train_url_model

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
RULES = [
    Rule("block", "test", "/"),
    Rule("allow", "shop.test", "/en/"),
    Rule("allow", "a.invalid", "/x"),
    Rule("block", "invalid", "/xyz"),
]


def labelled_url(number):
    """Generate a (url, blocked) pair; blocked URLs use three patterns with distinct features."""
    rng = random.Random(number)
    site = rng.choice(["news", "wiki", "library", "forum"])
    page = rng.randrange(10**4)
    blocked_urls = [
        f"https://{rng.getrandbits(48):x}.example/{page}",
        f"https://{site}.example/{page}?" + "&".join(f"{key}=1" for key in "abcde"),
        f"https://{site}.invalid/{page}",
    ]
    allowed_url = f"https://{site}.example/{page}"
    return (rng.choice(blocked_urls), True) if number % 2 else (allowed_url, False)


@pytest.fixture(scope="module")
def model(frames):
    rows = [
        *map(labelled_url, range(600)),
        (None, True),
        ("https://news.example/", None),
    ]
    return train_url_model(
        with_conflicting_columns(frames.of(LABELLED, rows * 2)), trees=5
    )


def test_extracts_lexical_features(frames):
    rows = [("http://a-1.bb/x/22?p=1&q#r?s", "a-1.bb", "/x/22")]
    features = (column.alias(name) for name, column in lexical_features().items())
    result = only(
        frames.of("url string, host string, path string", rows).select(*features)
    )
    # In the URL, one character occurs four times and six occur twice; in the host, one occurs twice.
    assert result.pop("entropy") == pytest.approx(math.log2(28) - (4 * 2 + 6 * 2) / 28)
    assert result.pop("host_entropy") == pytest.approx(math.log2(6) - 2 / 6)
    assert result == {
        "length": 28,
        "host_length": 6,
        "host_depth": 2,
        "path_depth": 2,
        "digit_ratio": 4 / 28,
        "host_digit_ratio": 1 / 6,
        "host_hyphens": 1,
        "parameters": 2,
        "query_length": 5,
    }


def test_classifies_held_out_urls_accurately(model, frames):
    held_out = frames.of(
        "url string, page_id boolean", map(labelled_url, range(1000, 1400))
    )
    assert model.judge(held_out).filter("page_id = (verdict = 'block')").count() >= 396


def test_longest_matching_rule_takes_precedence(frames):
    expected = {
        "http://a.TEST/x?y#z": ("a.test", "/x", "test/", "block"),
        "http://test/": ("test", "/", "test/", "block"),
        "http://m.shop.test/en/1": ("m.shop.test", "/en/1", "shop.test/en/", "allow"),
        "http://shop.test/EN/1": ("shop.test", "/EN/1", "test/", "block"),
        "http://myshop.test/en/": ("myshop.test", "/en/", "test/", "block"),
        "http://a.invalid/xyz": ("a.invalid", "/xyz", "invalid/xyz", "block"),
        "http://contest/": ("contest", "/", None, "allow"),
        "http://a.test?to=x://b.test/": ("a.test", "", None, "allow"),
        "http://É.test:80/": ("É.test:80", "/", None, "allow"),
        "a.test/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained = train_url_model(frames.of(LABELLED, []))
    classified = untrained.judge(frames.of(PAGES, enumerate(expected)), RULES)
    result = values(classified, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in result] == list(expected.values())


def test_sample_verdicts_match_reference_implementation(spark, large_sample_dir):
    pages = read_corpus(spark, large_sample_dir, "pages")
    labelled = pages.select("url", pages.url.rlike("://[^/]*casino").alias("blocked"))
    verdicts = records(classify_urls(spark, large_sample_dir, labelled).sort("page_id"))

    model_outcomes = set()
    for row, (_, url) in zip(verdicts, values(pages, "page_id", "url"), strict=True):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host_rules = (
            rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")
        )
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            rule and rule.name,
        )
        if rule:
            assert row["verdict"] == rule.verdict
        else:
            model_outcomes.add((row["verdict"], "casino" in host))
    assert model_outcomes == {("allow", False), ("block", True)}


def test_distinguishes_long_suffixes_by_first_character(frames):
    rows = [
        (f"http://{'ab'[n % 2]}{'x' * 300}.example/{n}", n % 2 == 1)
        for n in range(100, 300)
    ]
    trained = train_url_model(frames.of(LABELLED, rows[:150]), trees=2)
    classified = trained.judge(frames.of("url string, page_id boolean", rows[150:]))
    assert set(values(classified, "page_id", "verdict")) == {
        (False, "allow"),
        (True, "block"),
    }


def test_classifies_all_edge_case_rows(model, frames):
    long_url = (
        "http://" + "a." * 50_000 + "example/" + "b/" * 50_000 + "?" + "c&" * 50_000
    )
    rows = [
        (None, None),
        (1, ""),
        (2, "://"),
        (3, long_url),
        (4, "http://漢\n😀/"),
        (1, ""),
    ]
    classified = model.judge(with_conflicting_columns(frames.of(PAGES, rows)), RULES)
    valid = classified.filter(
        "verdict IN ('allow', 'block') AND block_probability BETWEEN 0 AND 1"
    )
    assert row_multiset(valid, ["page_id"]) == Counter(row[:1] for row in rows)
    assert model.judge(frames.of(PAGES, [])).isEmpty()


def test_single_class_model_predicts_that_class(frames):
    trained = train_url_model(
        frames.of(LABELLED, [("http://a/", True), ("http://a/", False)])
    )
    assert values(trained.judge(frames.of(PAGES, [(1, "http://b/")])), "verdict") == [
        "block"
    ]
