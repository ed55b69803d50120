import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from slot_planner.llm import queries
from slot_planner.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    isotonic_fit,
    score_quality,
)
from slot_planner.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.helpers import row_multiset, read_rows, table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS


def test_query_is_accurate_and_calibrated_on_held_out_labels(
    spark, sample_dir, sample_texts
):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(sample_texts)
    for row in rows_by_id.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    errors = np.array(
        [rows_by_id[label["doc_id"]].score - label["quality"] for label in labels]
    )
    assert np.mean(np.abs(errors) < 0.5) > 0.93
    assert np.mean(errors**2) < 0.5 * np.var([label["quality"] for label in labels])


def test_edge_case_scores_depend_only_on_text(spark, sample_dir, odd_docs, no_docs):
    model = queries.fit_standard_quality_model(spark, sample_dir)
    predictions = [
        model.predict(pa.array([text or ""]))[0] >= 0.5
        for _, text in EDGE_CASE_DOCUMENTS
    ]
    expected = Counter(
        (doc_id, int(is_accepted))
        for (doc_id, _), is_accepted in zip(EDGE_CASE_DOCUMENTS, predictions)
    )
    assert (
        row_multiset(
            score_quality(odd_docs, model).filter("score BETWEEN 0 AND 1"),
            "doc_id",
            "predicted",
        )
        == expected
    )
    accepted_rows = Counter(
        (*row, "mine")
        for row, is_accepted in zip(EDGE_CASE_DOCUMENTS, predictions)
        if is_accepted
    )
    assert (
        row_multiset(drop_low_quality(odd_docs, model), "doc_id", "text", "score")
        == accepted_rows
    )
    assert score_quality(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([(1, None), (None, 1), (2, 7)], 0.5), ([(1, 0), (9, 0), (9, 0)], 0.0)],
)
def test_score_is_constant_when_a_class_is_missing(spark, odd_docs, labels, score):
    model = fit_quality_model(
        odd_docs, table(spark, labels, "doc_id long, quality int")
    )
    assert model.predict(pa.array(["", "some text"])).tolist() == [score, score]


def test_features_approximate_a_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), count=20_000, seed=0)(points)[
        :, :-1
    ]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_fit_pools_violators_by_weight():
    knots, values = isotonic_fit([(3, 0.0, 1), (1, 0.0, 1), (2, 1.0, 3), (4, 1.0, 1)])
    assert (knots.tolist(), values.tolist()) == ([1, 2, 3, 4], [0, 0.75, 0.75, 1])


def test_text_statistics_match_hand_computed_values():
    empty_stats, text_stats, _ = compute_text_statistics(
        pa.array(["", "Go go GO 12 now!", "now! now!"])
    )
    ratios = dict(zip(STATISTICS, text_stats**2))
    expected = {
        "upper_case": 3 / 16,
        "digits": 2 / 16,
        "symbols": 1 / 16,
        "short_words": 4 / 5,
    }
    expected |= {
        "repeated_words": 2 / 5,
        "commonest_word": 2 / 5,
        "repeated_pairs": 1 / 5,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert not empty_stats.any()
