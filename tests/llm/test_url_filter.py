"""Tests for URL rules, and for the character n-gram models against a reference implementation and unseen hosts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stageledger.llm import queries, settings
from stageledger.llm.url_filter import filter_urls
from stageledger.workspace import create_small_df
from tests.llm.support import to_multiset, run_reference_sql, with_conflicting_columns
from tests.support import to_pandas, assert_same_rows, collect_tuples


def run_url_filter(spark, pages, rules=settings.URL_RULES, **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, "page_id long, url string")
    )
    return filter_urls(
        pages_df,
        create_small_df(spark, rules, "verdict string, host string, path string"),
        **options,
    )


def log_likelihood(training_urls: list[str], url: str, order: int) -> float:
    def extract_ngrams(text):
        padded = "\x02" * order + re.sub(r"\d", "0", text) + "\x03"
        return [
            ([padded[i - n : i] for n in range(order + 1)], padded[i])
            for i in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1
    total_log_prob = 0.0
    for contexts, character in extract_ngrams(url):
        prob = 1 / 256
        for counts in (
            counts_by_context[context]
            for context in contexts
            if counts_by_context[context].total() >= 3
        ):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        total_log_prob += math.log(prob)
    return total_log_prob / (len(url) + 1)


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?x=/y#z",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("://net/fr/x://com/\n", "net", "/fr/x://com/\n", "net/fr/", "block"),
        (
            "http://" + "a." * 20_000 + "net/es/",
            "a." * 20_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://É.com:80/", "É.com:80", "/", None, None),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    verdicts_df = run_url_filter(spark, [(None, case[0]) for case in cases] * 2)
    rule_matches_df = verdicts_df.select(
        "host", "path", "rule", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert to_multiset(rule_matches_df) == Counter(case[1:] for case in cases * 2)
    assert set(to_multiset(verdicts_df, "verdict")) == {("allow",), ("block",)}


def test_models_classify_hosts_with_no_matching_rule(spark, like_a_cluster):
    # Synthetic hosts. Rules cover two TLDs, so URLs under the third must be classified by their keywords.
    rng = random.Random(1)
    keywords = {
        "allow": ["library", "garden", "recipes", "physics"],
        "block": ["casino", "jackpot", "pillz", "xxbets"],
    }

    def make_url(verdict, tld):
        host = "-".join(rng.sample(keywords[verdict], 2))
        return f"{host}.{tld}/{rng.choice(keywords[verdict])}/{rng.randrange(999)}"

    matched_urls = {
        verdict: {make_url(verdict, tld) for _ in range(60)}
        for verdict, tld in zip(keywords, ("aa", "bb"))
    }
    unmatched_verdicts = {
        make_url(verdict, "example"): verdict for verdict in keywords for _ in range(10)
    }
    urls = [*unmatched_verdicts, *matched_urls["allow"], *matched_urls["block"]]
    pages = [(page_id, f"https://{url}") for page_id, url in enumerate(urls)]
    verdicts_pdf = to_pandas(
        run_url_filter(
            spark, pages, [("allow", "aa", "/"), ("block", "bb", "/")], max_order=3
        )
    )
    verdicts_pdf = verdicts_pdf.sort_values("page_id").head(len(unmatched_verdicts))
    assert verdicts_pdf["verdict"].tolist() == list(unmatched_verdicts.values())

    held_out_df = create_small_df(spark, [(url,) for url in urls], "text string").where(
        "pmod(xxhash64(text), 5) = 0"
    )
    allow_train, block_train = (
        list(class_urls - {url for (url,) in collect_tuples(held_out_df)})
        for class_urls in matched_urls.values()
    )
    expected = [
        log_likelihood(block_train, url, 3) - log_likelihood(allow_train, url, 3)
        for url in unmatched_verdicts
    ]
    assert verdicts_pdf["score"].tolist() == pytest.approx(expected, abs=1e-5)


def test_empty_rules_allow_all_urls_and_empty_input_returns_no_rows(spark):
    assert to_multiset(
        run_url_filter(spark, [(1, "http://a.org/")], []), "verdict", "block_chance"
    ) == {("allow", None): 1}
    assert run_url_filter(spark, []).isEmpty()


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    rule_matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(rule_matches_df, run_reference_sql("url_rule_matches", sample_dir))
