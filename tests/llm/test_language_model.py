import random
import zlib
from collections import Counter
from dataclasses import replace
from math import log10
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from slot_planner.llm import queries
from slot_planner.llm.exchange import (
    BOUNDARY,
    class_bigrams,
    fit_exchange_classes,
    log_likelihood,
    move_gains,
)
from slot_planner.llm.language_model import (
    DISCOUNT,
    UnitIndex,
    fit_class_model,
    score_texts,
)
from slot_planner.llm.sums import sum_over_partitions
from tests.helpers import nulls_first, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    lower_ascii,
    split_words,
)

END_TOKEN = None


def reference_tokenize(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


def reference_unigram_stats(text, counts):
    tokens = reference_tokenize(text)
    denominator = counts.total() + len(counts) + 1
    base_score = sum(log10((counts[token] + 1) / denominator) for token in tokens)
    return len(tokens), sum(counts[token] > 0 for token in tokens), base_score


def test_query_counts_exactly_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir, sample_texts
):
    held_out_ids = {
        doc_id
        for doc_id, _ in sample_texts
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in sample_texts
        if doc_id not in held_out_ids
        for token in reference_tokenize(text)
    )
    rows_by_id = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(sample_texts)
    for doc_id, text in sample_texts:
        row = rows_by_id[doc_id]
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference_unigram_stats(text, counts), rel=1e-9
        )
    assert sum(
        rows_by_id[doc_id].score > rows_by_id[doc_id].base_score
        for doc_id in held_out_ids
    ) > 0.9 * len(held_out_ids)


def test_edge_case_scores_match_reference_with_small_in_memory_vocabulary(
    spark, odd_docs
):
    training_rows = [row for row in EDGE_CASE_DOCUMENTS if row[0] not in (6, 12)]
    model = fit_class_model(
        make_documents(spark, training_rows),
        n_classes=5,
        word_units=20,
        ending_units=9,
        carried_words=100,
    )
    counts = Counter(
        token for _, text in training_rows for token in reference_tokenize(text)
    )
    words = sorted(
        {
            word
            for _, text in EDGE_CASE_DOCUMENTS
            for word in reference_tokenize(text)[:-1]
        }
    )
    class_by_token = dict(
        zip(words, model.classes[model.units.of(pa.array(words, pa.binary()))])
    ) | {END_TOKEN: BOUNDARY}

    def iter_bigrams(text):
        return zip([END_TOKEN, *reference_tokenize(text)], reference_tokenize(text))

    class_bigram_counts = np.zeros((5, 5))
    for prev_token, token in (
        bigram for _, text in training_rows for bigram in iter_bigrams(text)
    ):
        class_bigram_counts[class_by_token[prev_token], class_by_token[token]] += 1
    assert (class_bigram_counts == model.class_bigrams).all()
    transitions = model.transitions()
    class_totals = class_bigram_counts.sum(axis=0)
    assert transitions.sum(axis=1) == pytest.approx(1)

    def compute_probability(prev_token, token):
        emission_prob = (max(counts[token] - DISCOUNT, 0) + DISCOUNT / 2) / max(
            class_totals[class_by_token[token]], 1
        )
        return transitions[class_by_token[prev_token], class_by_token[token]] * (
            1 if token is END_TOKEN else emission_prob
        )

    expected = [
        (
            doc_id,
            *reference_unigram_stats(text, counts),
            sum(log10(compute_probability(*bigram)) for bigram in iter_bigrams(text)),
        )
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    actual = [
        tuple(row) for row in score_texts(odd_docs, model).drop("perplexity").collect()
    ]
    for row, expected_row in zip(
        sorted(actual, key=nulls_first), sorted(expected, key=nulls_first), strict=True
    ):
        assert row[0] == expected_row[0] and row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


def test_frequent_long_word_is_held_in_memory_and_distinguished_from_similar_word(
    spark,
):
    frequent_word, similar_word = ("a" * 100 + middle + "z" * 100 for middle in "12")
    rows = [(doc_id, f"{frequent_word} w{doc_id}") for doc_id in range(30)] + [
        (30, similar_word)
    ]
    model = fit_class_model(
        make_documents(spark, rows),
        n_classes=3,
        word_units=1,
        ending_units=2,
        carried_words=1,
    )
    assert model.frequent["count"].to_pylist() == [30]

    counts = Counter(token for _, text in rows for token in reference_tokenize(text))
    actual = {
        row.doc_id: row[1:4]
        for row in score_texts(make_documents(spark, rows), model).collect()
    }
    assert actual == {
        doc_id: pytest.approx(reference_unigram_stats(text, counts))
        for doc_id, text in rows
    }


def test_many_words_with_same_suffix_are_clustered_by_context(spark):
    rng = random.Random(0)
    a_words, b_words = ([f"{prefix}{i}ing" for i in range(1200)] for prefix in "ab")
    repeated_words = [words * 12 + words[:500] * 12 for words in (a_words, b_words)]
    phrases = [
        f"the {a} of {b}"
        for a, b in zip(*(rng.sample(words, len(words)) for words in repeated_words))
    ]
    rows = [(doc_id, " ".join(phrases[doc_id::100])) for doc_id in range(100)]
    model = fit_class_model(make_documents(spark, rows), n_classes=8)
    assigned_classes = [
        set(model.classes[model.units.of(pa.array(words, pa.binary()))])
        for words in (a_words, b_words)
    ]
    assert not assigned_classes[0] & assigned_classes[1]


def test_joined_and_in_memory_vocabularies_give_same_class_bigrams_and_scores(
    spark, odd_docs
):
    in_memory_model, join_model = (
        fit_class_model(odd_docs, n_classes=5, max_sweeps=2, carried_words=n)
        for n in (10_000, 2000)
    )
    assert (
        in_memory_model.further_units is None
        and join_model.further_units.count() > 2000
    )
    assert (join_model.class_bigrams == in_memory_model.class_bigrams).all()
    scores = [
        sorted(row.score for row in score_texts(odd_docs, model).collect())
        for model in (in_memory_model, join_model)
    ]
    assert scores[1] == pytest.approx(scores[0], rel=1e-9)


def test_single_vocabulary_join_handles_consecutive_rare_words_and_duplicate_texts(
    spark,
):
    rng = random.Random(1)
    words = (
        ["the"] * 30
        + [f"w{i}" for i in range(40)] * 2
        + [f"rare{i}" for i in range(40)]
    )
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(60)] + [
        "w1",
        "w1 w1 w1",
        "the",
        None,
    ]
    rows = [*enumerate(texts), *list(enumerate(texts))[::3], *[(None, texts[1])] * 5]
    docs_df = make_documents(spark, rows).repartition(3)
    in_memory_model, join_model = (
        fit_class_model(docs_df, n_classes=4, max_sweeps=1, carried_words=n)
        for n in (1000, 1)
    )
    unit_by_word = {
        bytes(row.word): row.unit for row in join_model.further_units.collect()
    }
    assert len(unit_by_word) == len(in_memory_model.units.words) - 1 > 30

    def get_class(token):
        if token is END_TOKEN:
            return BOUNDARY
        word = pa.array([token], pa.binary())
        return join_model.classes[
            unit_by_word.get(word[0].as_py(), join_model.units.of(word)[0])
        ]

    class_bigram_counts = np.zeros((4, 4))
    for _, text in rows:
        classes = [BOUNDARY, *map(get_class, reference_tokenize(text))]
        np.add.at(class_bigram_counts, (classes[:-1], classes[1:]), 1)
    assert (class_bigram_counts == join_model.class_bigrams).all()

    aligned_classes = np.append(
        join_model.classes[: len(join_model.units) - 1],
        [*map(get_class, in_memory_model.units.words.to_pylist())],
    )
    expected_df = score_texts(
        docs_df,
        replace(
            in_memory_model, classes=aligned_classes, class_bigrams=class_bigram_counts
        ),
    )
    actual_df = score_texts(docs_df, join_model)
    assert physical_plan(actual_df).count("Join [word") == 1
    sorted_results = (
        sorted(df.collect(), key=nulls_first) for df in (actual_df, expected_df)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[0] == expected_row[0] and row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


def test_sparse_count_matrix_is_collected_in_compressed_form(spark):
    def accumulate_counts(matrix, batch):
        np.add.at(
            matrix, (batch["id"].to_numpy() % 500, batch["id"].to_numpy() % 500), 1
        )

    input_df, collected_tables = spark.range(1500), []
    original_to_arrow = type(input_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    with patch.object(type(input_df), "toArrow", spy_to_arrow):
        matrix = sum_over_partitions(input_df, (500, 500), accumulate_counts)
    assert (matrix == 3 * np.eye(500)).all()
    assert 0 < sum(table.nbytes for table in collected_tables) < matrix.nbytes / 10


def test_move_gain_equals_change_in_log_likelihood():
    bigrams = np.random.default_rng(0).poisson(2, (12, 12)).astype(float)
    bigrams += bigrams.T + 7 * np.roll(np.eye(12), 1, axis=1)
    classes = np.array([BOUNDARY, *(1 + np.arange(11) % 4)])
    class_bigram_counts = class_bigrams(bigrams, classes, 5)
    membership = np.eye(5)[classes]
    gains = move_gains(
        class_bigram_counts,
        classes,
        bigrams @ membership,
        bigrams.T @ membership,
        bigrams.diagonal(),
    )
    for unit in range(1, 12):
        for target in range(1, 5):
            counts_after_move = class_bigrams(
                bigrams, np.where(np.arange(12) == unit, target, classes), 5
            )
            assert gains[unit, target] == pytest.approx(
                log_likelihood(counts_after_move) - log_likelihood(class_bigram_counts)
            )


def test_rare_words_with_same_suffix_share_a_unit():
    units = UnitIndex(words=pa.array([b"thing"]), endings=pa.array([b"ing", b"a"]))
    words = pa.array([b"thing", b"sing", b"ing", b"a", b"ha", b"other"])
    assert units.of(words).tolist() == [4, 2, 2, 3, 1, 1]


def test_exchange_recovers_true_classes_and_converges_to_local_optimum():
    rng = random.Random(0)
    true_classes = [range(1, 6), range(6, 11), range(11, 16)]
    sequence = [BOUNDARY]
    for _ in range(500):
        sequence += [
            rng.choice(members)
            for members in true_classes
            for _ in range(1 + (rng.random() < 0.1))
        ] + [BOUNDARY]
    bigrams = np.zeros((16, 16))
    np.add.at(bigrams, (sequence[:-1], sequence[1:]), 1)
    classes = fit_exchange_classes(bigrams, n_classes=4, max_sweeps=20)
    assert sorted(
        np.flatnonzero(classes == class_id).tolist() for class_id in (1, 2, 3)
    ) == list(map(list, true_classes))

    def reference_log_likelihood(classes):
        counts = class_bigrams(bigrams, classes, 4)
        return sum(n * np.log(n) for n in counts.ravel() if n) - 2 * sum(
            n * np.log(n) for n in counts.sum(axis=0) if n
        )

    moves = [
        np.where(np.arange(16) == unit, target, classes)
        for unit in range(1, 16)
        for target in (1, 2, 3)
    ]
    assert max(map(reference_log_likelihood, moves)) == reference_log_likelihood(
        classes
    )


def test_model_fit_on_empty_input_scores_all_tokens_as_unknown(spark, no_docs):
    model = fit_class_model(no_docs)
    row = score_texts(make_documents(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -20 < row.score < 0
    assert score_texts(no_docs, model).isEmpty()
