import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, isnotnull, lit, when

from reelwise.llm.columns import hash_bucket
from reelwise.llm.jobs import URL_RULES, url_verdicts
from reelwise.llm.url_filter import UrlRule, classify_urls
from reelwise.llm.url_model import fit_url_model
from tests.llm.support import sort_rows, collect_sorted_rows, read_sample_table, table
from tests.support import sample_data_dir

EXAMPLES_SCHEMA = "url string, rejected boolean"
RULES_SCHEMA = "verdict string, host string, path string"


def generate_urls(seed, n_urls):
    """Yield synthetic (url, rejected) pairs with alternating labels."""
    rng = random.Random(seed)
    topics = ["news", "wiki", "docs", "bücher😀"], ["bet", "pills", "win"]
    for i in range(n_urls):
        first, second = rng.choices(topics[i % 2], k=2)
        yield f"https://{first}-{second}.example.com/{rng.randrange(10**4)}", bool(
            i % 2
        )


def log_likelihood(url, training_urls):
    def transitions(text):
        padded = "\x02" * 4 + text + "\x03"
        return [(padded[i - 4 : i], padded[i]) for i in range(4, len(padded))]

    next_char_counts = defaultdict(Counter)
    for context, char in (pair for text in training_urls for pair in transitions(text)):
        for start in range(5):
            next_char_counts[context[start:]][char] += 1
    total = 0
    for context, char in transitions(url):
        prob = 1 / 0x110000
        for counts in (next_char_counts[context[start:]] for start in range(4, -1, -1)):
            if counts.total() >= 3:
                prob = (counts[char] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_scores_match_reference_markov_models_and_classify_unseen_urls(
    shuffling_spark, without_python
):
    examples_df = table(
        shuffling_spark,
        [*generate_urls(1, 200), (None, True), ("x", None)],
        EXAMPLES_SCHEMA,
    )
    unseen = [*generate_urls(2, 40)]
    classified_df = classify_urls(
        table(shuffling_spark, unseen, EXAMPLES_SCHEMA),
        model=fit_url_model(examples_df),
    )
    rows = collect_sorted_rows(
        classified_df, "url", "rejected", "verdict", "log_ratio", "reject_probability"
    )

    train = (
        examples_df.where(hash_bucket("url", lit(5)) > 0)
        .select("url", "rejected")
        .dropna()
    )
    train = set(train.collect())
    allowed, blocked = (
        [url for url, label in train if label == target] for target in (False, True)
    )
    assert len(rows) == len(unseen)
    for url, rejected, verdict, log_ratio, probability in rows:
        expected = log_likelihood(url, blocked) - log_likelihood(url, allowed)
        assert log_ratio == pytest.approx(expected, abs=1e-5)
        assert verdict == ("block" if rejected else "allow")
        assert probability == pytest.approx(float(rejected), abs=0.1)


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    expected = [
        ("http://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/"),
        ("http://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("ftp://net/", "net", "/", "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://internet/", "internet", "/", None),
        (
            "http://example.com/de/\n://x",
            "example.com",
            "/de/\n://x",
            "example.com/de/",
        ),
        ("://É.org/fr/" + "é" * 50_000, "É.org", "/fr/" + "é" * 50_000, "org/fr/"),
        ("http://a.org:80/fr/", "a.org:80", "/fr/", None),
        ("example.net/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages_df = table(
        spark, [(row[0], "old") for row in expected], "url string, verdict string"
    )
    rows = collect_sorted_rows(
        classify_urls(pages_df, URL_RULES), "url", "host", "path", "rule", "verdict"
    )
    assert [row[:4] for row in rows] == sort_rows(expected)
    verdicts = {rule.name: [rule.verdict] for rule in URL_RULES} | {
        None: ["allow", "block"]
    }
    assert all(verdict in verdicts[rule] for *_, rule, verdict in rows)


@pytest.mark.parametrize(
    "urls", [[], ["http://a.net/1", "http://b.net/2", "http://a.com/1"]]
)
def test_only_rules_block_when_a_training_class_is_missing(spark, urls):
    classified_df = classify_urls(table(spark, zip(urls), "url string"), URL_RULES)
    expected = [(url, "block" if ".net" in url else "allow") for url in urls]
    assert collect_sorted_rows(classified_df, "url", "verdict") == sort_rows(expected)


def brute_force_rule_match(url, rules):
    """Return the URL's host and path, and the name and verdict of the longest matching rule."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    matches = [
        (len(rule.name), rule.verdict, rule.name)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    _, verdict, name = max(matches, default=(0, None, None))
    return host, path, name, verdict


def test_rule_table_lookup_matches_brute_force(shuffling_spark, without_python):
    rng = random.Random(6)

    # All hosts and paths are synthetic.
    def random_host_and_path(n_labels, n_chars):
        host = ".".join(
            rng.choices(["a", "b", "ab", "net", "org"], k=rng.randint(*n_labels))
        )
        return host, "/" + "".join(rng.choices("xyé/", k=rng.randint(*n_chars)))

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *random_host_and_path((2, 3), (1, 4)))
        for _ in range(900)
    ]
    urls = [
        "http://{}{}?q".format(*random_host_and_path((1, 5), (0, 6)))
        for _ in range(300)
    ] * 2 + [None, ""]
    rules_df = table(shuffling_spark, [*rules, (None, "a", "/")], RULES_SCHEMA)
    classified_df = classify_urls(
        table(shuffling_spark, zip(urls), "url string"), rules_df
    )
    rule_verdicts_df = classified_df.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    )
    expected = sort_rows((url, *brute_force_rule_match(url, rules)) for url in urls)
    assert (
        collect_sorted_rows(rule_verdicts_df, "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert {row[-1] for row in expected} == {"allow", "block", None}


def test_url_verdicts_applies_rules_then_falls_back_to_markov_models(spark):
    pages = read_sample_table("pages").select(["page_id", "url"]).to_pydict()
    urls = dict(zip(pages["page_id"], pages["url"]))
    rule_matches = {
        url: brute_force_rule_match(url, URL_RULES) for url in urls.values()
    }
    train = table(spark, zip(rule_matches), "url string").where(
        hash_bucket("url", lit(5)) > 0
    )
    train = [row.url for row in train.collect()]
    allowed, blocked = (
        [url for url in train if rule_matches[url][3] == v] for v in ("allow", "block")
    )

    rows = url_verdicts(spark, sample_data_dir("sf0.001")).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    ratios = {"allow": [], "block": []}
    for row in rows:
        url = urls[row.page_id]
        assert (row.host, row.path, row.rule, row.rule and row.verdict) == rule_matches[
            url
        ]
        if row.rule is None:
            ratio = log_likelihood(url.lower(), blocked) - log_likelihood(
                url.lower(), allowed
            )
            assert row.log_ratio == pytest.approx(ratio, abs=1e-5)
            ratios[row.verdict].append(ratio)
    assert max(ratios["allow"]) < min(ratios["block"])
