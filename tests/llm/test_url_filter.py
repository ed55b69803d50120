import re
from collections import Counter

import numpy as np
import pytest

from slot_planner.llm import queries
from slot_planner.llm.url_filter import _estimate_prior_strength, classify_urls
from tests.helpers import row_multiset, read_rows, table
from tests.llm.corpus import lower_ascii, uses_python_udf, with_clashing_columns

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad int"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://org/",
        "http://notexample.org/es/",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/É?q=/x",
        "http://example.org/ES/",
        "http://É.example.org/en/12#top",
    ),
    *(
        "http://example.com?next=http://example.com/de/",
        "http://a.example.com:80/de/",
        "x://b.example.com/de/\nmore",
    ),
    "http://example.com/fr/" + "long" * 50_000,
]


def reference_url_filter(page_id, url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")
    labels = host.split(".")
    addresses = [".".join(labels[start:]) + path for start in range(len(labels))]
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if any(address.startswith(rule) for address in addresses)
    ]
    rule = max(matching_rules, key=len, default=None)
    return page_id, host, path, rule, queries.URL_RULES.get(rule, "allow")


def test_query_matches_reference_filter(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir).drop("bad_share", "bad_bound")
    assert row_multiset(result) == Counter(
        reference_url_filter(row["page_id"], row["url"])
        for row in read_rows(sample_dir, "pages")
    )
    assert not uses_python_udf(result)


def test_edge_cases_match_reference_filter_with_empty_outcomes(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[7]),
        (None, EDGE_CASE_URLS[7]),
    ]
    classified_df = classify_urls(
        with_clashing_columns(table(spark, rows, PAGES)),
        table(spark, [], OUTCOMES),
        queries.URL_RULES,
    )
    assert row_multiset(classified_df.drop("bad_share", "bad_bound")) == Counter(
        reference_url_filter(*row) for row in rows
    )


def test_empty_input(spark):
    assert classify_urls(table(spark, [], PAGES), table(spark, [], OUTCOMES)).isEmpty()


def test_hosts_with_few_observations_fall_back_to_domain_prior(spark, either_size):
    # All hostnames in this test are synthetic.
    counts = {
        f"h{host}.good{domain}.test": (30, 1)
        for domain in range(5)
        for host in range(3)
    }
    counts |= {
        f"h{host}.{domain}": (30, 29)
        for domain in ("spam.test", "spam.co.uk", "shady.test")
        for host in range(6)
    }
    counts |= {
        "www.shop.co.uk": (50, 0),
        "honest.shady.test": (300, 3),
        "unlucky.good0.test": (1, 1),
    }
    counts |= {"hacked.good1.test": (5000, 4900)}
    outcomes = [
        (f"http://{host}/", int(page < bad_count))
        for host, (page_count, bad_count) in counts.items()
        for page in range(page_count)
    ]
    expected = {
        "new.spam.test": "block",
        "user@new.spam.co.uk.:8080": "block",
        "hacked.good1.test": "block",
        "honest.shady.test": "allow",
        "unlucky.good0.test": "allow",
        "new.good1.test": "allow",
        "new.shop.co.uk": "allow",
        "never.seen.invalid": "allow",
        "10.0.0.1": "allow",
        "h0.spam.test": "allow",
    }
    pages_df = table(spark, [(1, f"https://{host}/page") for host in expected], PAGES)
    classified_df = classify_urls(
        pages_df,
        table(spark, [*outcomes, (None, None)], OUTCOMES),
        {"h0.spam.test/": "allow"},
    )
    assert dict(classified_df.select("host", "verdict").collect()) == expected


def test_estimator_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 60, 3000)
    bad_counts = rng.binomial(page_counts, rng.beta(6, 14, len(page_counts)))
    hosts_df = table(
        spark,
        [("", float(n), float(k)) for n, k in zip(page_counts, bad_counts)],
        "root string, n double, bad double",
    )
    assert _estimate_prior_strength(hosts_df, ["root"]) == pytest.approx(20, rel=0.15)
