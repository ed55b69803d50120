from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slot_planner.llm import near_dedup, queries
from slot_planner.llm.minhash import MultiIndex, ShingleSets
from slot_planner.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tests.helpers import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    reference_components,
    make_documents,
    apply_random_edits,
    lower_ascii,
    random_text,
    split_words,
)


def shingles(text, size):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_dedup(rows, shingle_size):
    def is_near_duplicate(left, right):
        intersection_size = len(left & right)
        return intersection_size > 0 and 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        )

    shingle_sets = [set(map(hash, shingles(text, shingle_size))) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_near_duplicate(shingle_sets[i], shingle_sets[j])
    ]
    for (doc_id, _), doc_shingles, component in zip(
        rows, shingle_sets, reference_components(len(rows), edges)
    ):
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert row_multiset(queries.minhash_dedup(spark, sample_dir)) == Counter(
        brute_force_dedup(sample_texts, 2)
    )


def test_edge_cases_match_brute_force(odd_docs):
    assert row_multiset(near_duplicates(odd_docs)) == Counter(
        brute_force_dedup(EDGE_CASE_DOCUMENTS, 5)
    )


def test_adversarial_clusters_match_brute_force_with_small_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 90_000)
    shared_prefix = random_text(1, 60)
    words = random_text(2, 400).split()
    texts = [
        apply_random_edits(random_text(3, 120), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    texts += [
        f"{shared_prefix} {random_text(100 + seed, 3 + seed % 25)}"
        for seed in range(100)
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 290, 10)]
    at_threshold = random_text(4, 104).split()
    below_threshold = random_text(5, 104).split()
    texts += map(
        " ".join,
        (at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]),
    )
    rows = list(enumerate(texts))
    expected = list(brute_force_dedup(rows, 5))
    assert [is_kept for *_, is_kept in expected[-4:]] == [True, False, True, True]
    assert row_multiset(near_duplicates(make_documents(spark, rows))) == Counter(
        expected
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected_rows = {
        row
        for row, result in zip(
            EDGE_CASE_DOCUMENTS, brute_force_dedup(EDGE_CASE_DOCUMENTS, 5)
        )
        if result[-1]
    }
    assert deduplicated_df.columns == odd_docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "text", "component") == Counter(
        (*row, "mine") for row in expected_rows
    )


def test_empty_input(no_docs):
    assert near_duplicates(no_docs).isEmpty()


def test_rejects_index_with_low_recall_at_similarity_threshold(no_docs):
    with pytest.raises(ValueError, match="would miss pairs"):
        near_duplicates(no_docs, SimilarityConfig(similarity=0.5))
    assert MultiIndex().recall(0.8) > 0.9998


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(chunks=5, chunk_size=8, chunk_errors=2, bits=2)]
)
def test_signatures_within_the_radius_always_share_a_key(index):
    rng = np.random.default_rng(0)
    for _ in range(200):
        # Worst case: all but one chunk exceed the error limit by one.
        mismatches = np.tile(
            np.arange(index.chunk_size) <= index.chunk_errors, (index.chunks, 1)
        )
        mismatches = np.flatnonzero(rng.permuted(mismatches, axis=1))
        signatures = np.tile(
            rng.integers(1 << index.bits, size=index.length, dtype=np.uint8), (3, 1)
        )
        signatures[1, rng.permutation(mismatches)[1:]] ^= 1
        signatures[2, mismatches] ^= 1
        original_keys, within_radius_keys, beyond_radius_keys = map(
            set, index.keys(signatures)
        )
        assert (
            original_keys & within_radius_keys
            and not original_keys & beyond_radius_keys
        )
        assert index.are_close(signatures[:1], signatures).tolist() == [
            [True, True, False]
        ]


def test_signature_distances_match_independent_minhash_distribution():
    index = MultiIndex()
    texts = [random_text(seed, 100, 10**9).split() for seed in range(2000)]
    full_sets, prefix_sets = (
        ShingleSets.of(pa.array([" ".join(words[:n]) for words in texts]), 1)
        for n in (100, 80)
    )
    distances = (index.signatures(full_sets) != index.signatures(prefix_sets)).sum(
        axis=1
    )
    assert distances.mean() == pytest.approx(144 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(144 * 0.2 * 0.8, rel=0.12)
