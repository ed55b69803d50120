"""Every key, password and token in this file is made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from math import cbrt, erfc, log, sqrt

import pytest

from slot_planner.llm import queries
from slot_planner.llm.randomness import (
    BLOCK_SYMBOLS,
    ENCODINGS,
    with_randomness_score,
    with_is_random,
)
from slot_planner.llm.secret_scan import RANDOM_KIND, scan_secrets
from tests.helpers import row_multiset, table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    uses_python_udf,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
EDGE_CASE_TEXTS = [
    '😀é PassWord\' = "hunter22" and api_key:abcde apikey=abcdef',
    "token=token = swallowed_by_a_failing_match, to\u212aen=not_ascii",
    "AKIA" + "X" * 15 + " AKIA" + "X" * 16 + " akia" + "X" * 16,
    "secret=" + "ab12" * 6 + " " + "a" * 23 + "\n" + "0" * 24,
    "passwd=123456 " * 3000,
]


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_log_probability(token, encoding):
    alphabet = "".join(encoding.classes)
    n = len(token)
    alphabet_size = len(alphabet)
    dof = len(alphabet) - 1
    class_by_symbol = {
        symbol: symbols for symbols in encoding.classes for symbol in symbols
    }
    p_same_pair, p_same_triple = (
        sum((len(symbols) / alphabet_size) ** power for symbols in encoding.classes)
        for power in (2, 3)
    )
    chi_squared = sum(
        (token.count(symbol) - n / alphabet_size) ** 2 / (n / alphabet_size)
        for symbol in alphabet
    )
    transitions = sum(
        class_by_symbol[a] != class_by_symbol[b] for a, b in pairwise(token)
    )
    covariance = sum(
        a * b for a, b in pairwise(alphabet.index(symbol) - dof / 2 for symbol in token)
    )
    z_scores = [
        (cbrt(chi_squared / dof) - 1 + 2 / (9 * dof)) / sqrt(2 / (9 * dof)),
        (transitions - (n - 1) * (1 - p_same_pair))
        / sqrt(
            (n - 1) * p_same_pair * (1 - p_same_pair)
            + 2 * (n - 2) * (p_same_triple - p_same_pair**2)
        ),
        covariance / ((alphabet_size**2 - 1) / 12) / sqrt(n - 1),
    ]
    neg_log_p_sum = -sum(log(erfc(abs(z_score) / sqrt(2))) for z_score in z_scores)
    return log(1 + neg_log_p_sum + neg_log_p_sum**2 / 2) - neg_log_p_sum


def test_query_matches_reference_patterns(spark, sample_dir, sample_texts):
    result = queries.secret_findings(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert len(rows_by_id) == len(sample_texts) and not uses_python_udf(result)
    for doc_id, text in sample_texts:
        spans = reference_secret_spans(text)
        formatted_spans, kind_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(span[0] for span in spans)
        assert rows_by_id[doc_id][1:5] == (
            *(kind_counts[kind] for kind in REFERENCE_PATTERNS),
            sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in rows_by_id[doc_id].spans.split(",")
            if span and RANDOM_KIND not in span
        ] == formatted_spans


def test_edge_cases_match_reference_patterns(spark, no_docs):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(50, text) for text in EDGE_CASE_TEXTS]
        + [(None, EDGE_CASE_TEXTS[0])] * 2
    )
    scanned = scan_secrets(with_clashing_columns(make_documents(spark, rows))).collect()
    expected = Counter((doc_id, *reference_secret_spans(text)) for doc_id, text in rows)
    assert Counter((row.doc_id, *map(tuple, row.spans)) for row in scanned) == expected
    assert scan_secrets(no_docs).isEmpty()


def test_detects_random_tokens_and_ignores_patterned_tokens(spark):
    rng = random.Random(0)
    alphabets = ["".join(encoding.classes) for encoding in ENCODINGS]
    secrets = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(24, 124)
    ]
    non_secrets = [
        "internationalization",
        "donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "THIS_IS_A_VERY_LONG_CONSTANT_NAME",
        "usr/local/share/applications/editor",
        "the-quick-brown-fox-jumps-over-the-lazy-dog",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "31415926535897932384626433832795",
        "a1b2" * 10,
        "-" * 40,
    ]
    rows = [
        (doc_id, f"é {token}.") for doc_id, token in enumerate(secrets + non_secrets)
    ]
    spans = (
        scan_secrets(make_documents(spark, rows))
        .selectExpr("doc_id", "inline(spans)")
        .filter(f"kind = '{RANDOM_KIND}'")
    )
    detected = {rows[row.doc_id][1][row.start : row.end] for row in spans.collect()}
    assert detected <= set(secrets) and len(detected) >= 0.98 * len(secrets)


def test_detects_keys_with_a_prefix_or_in_a_path(spark):
    rng = random.Random(3)
    alphabets = {encoding.name: "".join(encoding.classes) for encoding in ENCODINGS}
    # Both the keys and the surrounding text are synthetic.
    templates = [
        ("key-{}", "base36", 32),
        ("example/services/incoming/webhooks/notifications/channel/{}", "base62", 24),
        ("internationalization_{}_production_settings", "base32", 32),
    ]
    tokens = [
        template.format("".join(rng.choices(alphabets[name], k=n)))
        for template, name, n in templates
        for _ in range(300)
    ]
    non_secrets = [
        "docs/internationalization/AbstractSingletonProxyFactoryBean",
        "key-" + "a1b2" * 10,
    ]
    rows = [
        (doc_id, f"é {non_secrets[0]} {token} {non_secrets[1]}.")
        for doc_id, token in enumerate(tokens)
    ]
    spans = (
        scan_secrets(make_documents(spark, rows))
        .selectExpr("doc_id", "inline(spans)")
        .filter(f"kind = '{RANDOM_KIND}'")
    )
    spans = spans.collect()
    assert all(
        rows[row.doc_id][1][row.start : row.end] == tokens[row.doc_id] for row in spans
    )
    assert len(set(spans)) == len(spans)
    detection_counts = [
        sum(row.doc_id // 300 == template_index for row in spans)
        for template_index in range(len(templates))
    ]
    assert min(detection_counts) >= 0.98 * 300, detection_counts


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    rng = random.Random(1)
    rows = [
        (encoding.name, "".join(rng.choices("".join(encoding.classes), k=200)))
        for encoding in ENCODINGS
        for _ in range(300)
    ]
    scored_rows = with_randomness_score(
        table(spark, rows, "made_in string, token string")
    ).collect()
    assert sum(row.encoding == row.made_in for row in scored_rows) > 0.99 * len(rows)
    assert 0.07 < sum(row.log_p < -2.3 for row in scored_rows) / len(rows) < 0.13
    assert 0.45 < sum(row.log_p < -0.69 for row in scored_rows) / len(rows) < 0.55


def test_symbol_pairs_are_counted_once_across_block_boundaries(spark, monkeypatch):
    rng = random.Random(2)
    encodings = {encoding.name: encoding for encoding in ENCODINGS}
    lengths = [
        2,
        3,
        *(
            num_blocks * BLOCK_SYMBOLS + offset
            for num_blocks in (1, 3)
            for offset in (-1, 0, 1, 2)
        ),
    ]
    rows = [
        ("".join(rng.choices("".join(encoding.classes), k=length)),)
        for encoding in ENCODINGS
        for length in lengths
    ]
    scored_rows = row_multiset(
        with_randomness_score(table(spark, rows, "token string"))
    )
    for token, encoding_name, log_p in scored_rows:
        assert log_p == pytest.approx(
            reference_log_probability(token, encodings[encoding_name]), abs=0.01
        )

    monkeypatch.setattr("slot_planner.llm.randomness.BLOCK_SYMBOLS", 3)
    assert (
        row_multiset(with_randomness_score(table(spark, rows, "token string")))
        == scored_rows
    )


def test_false_discovery_rate_is_controlled_per_length_bucket(spark):
    mostly_random = [("hex", 20, -5.0)] + [("hex", 20, -0.5)] * 9
    mostly_patterned = [("hex", 40, -5.0)] + [("hex", 40, -90.0)] * 9
    scored_df = table(
        spark,
        mostly_random + mostly_patterned,
        "encoding string, length int, log_p double",
    )
    verdicts = row_multiset(with_is_random(scored_df, 0.01), "length", "is_random")
    assert verdicts == {(20, True): 10, (40, False): 10}
