"""Tests for URL rule matching and host reputation shrinkage toward the domain prior. All hosts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import queries
from feedwright.llm.url_filters import HostReputation, beta_lower_bound, classify_urls
from feedwright.llm.urls import (
    normalize_host,
    extract_public_suffix,
    extract_registered_domain,
)
from feedwright.sources.tables import create_inline_table
from tests.compare import assert_same_result
from tests.installation import collect_sorted_rows


def build_host_reputation(
    spark, page_counts: dict[str, tuple[int, int]]
) -> HostReputation:
    """Fit a reputation model from each host's (bad, good) page counts."""
    rows = [
        (f"http://{host}/", page < bad)
        for host, (bad, good) in page_counts.items()
        for page in range(bad + good)
    ]
    return HostReputation.fit(
        create_inline_table(
            spark, [*rows, ("http://unsure.test/", None)], "url STRING, bad BOOLEAN"
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_inline_table(
        spark,
        [(url, url, 0, 0) for url in expected] * 2,
        "page_id STRING, url STRING, host INT, bad INT",
    )
    actual = classify_urls(
        pages_df,
        empty_reputation := build_host_reputation(spark, {}),
        queries.URL_RULES,
    ).collect()
    assert (
        len(actual) == 2 * len(expected)
        and {row[0]: row[1:5] for row in actual} == expected
    )
    assert classify_urls(pages_df.limit(0), empty_reputation).collect() == []


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "me@a.b.shop.test.:80": ("shop.test", "test"),
        "a.shop.co.zz": ("shop.co.zz", "co.zz"),
        "a.me.pages.test": ("me.pages.test", "pages.test"),
        "192.0.2.1": ("192.0.2.1", ""),
        "": ("", ""),
    }
    suffix = extract_public_suffix(normalize_host("host"), ["pages.test"])
    hosts_df = create_inline_table(spark, [(host,) for host in expected], "host STRING")
    actual_df = hosts_df.select(
        "host",
        F.struct(extract_registered_domain(normalize_host("host"), suffix), suffix),
    )
    assert dict(actual_df.collect()) == expected


@pytest.mark.parametrize(
    ("exceptions", "verdicts"),
    [
        (
            {},
            {
                "unlucky.good0.test": "allow",
                "new.spam.test": "block",
                "new.good1.test": "allow",
                "new.zz": "allow",
            },
        ),
        (
            {"hacked.good1.test": (1900, 100), "honest.spam.test": (5, 45)},
            {
                "hacked.good1.test": "block",
                "honest.spam.test": "allow",
                "new.good1.test": "allow",
            },
        ),
    ],
    ids=["uniform domains", "with exceptions"],
)
def test_domain_prior_dominates_only_for_hosts_with_few_observations(
    spark, exceptions, verdicts
):
    page_counts = {
        f"h{host}.good{domain}.test": (host % 3, 30)
        for host in range(4)
        for domain in range(8)
    }
    page_counts |= (
        {f"h{host}.spam.test": (30, host % 3) for host in range(8)}
        | {"unlucky.good0.test": (1, 0)}
        | exceptions
    )
    pages_df = create_inline_table(
        spark,
        [(None, f"https://{host}/") for host in verdicts],
        "page_id BIGINT, url STRING",
    )
    assert (
        dict(
            collect_sorted_rows(
                classify_urls(pages_df, build_host_reputation(spark, page_counts)),
                "host",
                "verdict",
            )
        )
        == verdicts
    )


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(1)
    bad_counts = rng.binomial(20, rng.beta(3, 7, 1000)).tolist()
    reputation = build_host_reputation(
        spark,
        {
            f"h{host}.one.test": (count, 20 - count)
            for host, count in enumerate(bad_counts)
        },
    )
    assert reputation.strengths["name"] == pytest.approx(10, rel=0.2)


def test_beta_lower_bound_approximates_quantile(spark):
    shapes_df = create_inline_table(
        spark,
        [(0.2, 2.0), (1.0, 1.0), (3.0, 7.0), (40.0, 2.0), (5e6, 5e6)],
        "a DOUBLE, b DOUBLE",
    )
    for a, b, bound in shapes_df.select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    ).collect():
        expected = np.quantile(np.random.default_rng(1).beta(a, b, 200_000), 0.05)
        assert bound == pytest.approx(expected, abs=0.01 if a == b == 1 else 0.002)


def test_url_parsing_and_rule_verdicts_match_reference_sql(spark, corpus_dir):
    verdicts_df = queries.compute_url_verdicts(spark, corpus_dir).withColumn(
        "verdict", F.expr("nvl2(rule, verdict, NULL)")
    )
    assert_same_result(
        verdicts_df.drop("bad_share", "bad_share_bound"),
        corpus_dir,
        queries.URL_RULE_MATCHES_SQL,
    )
