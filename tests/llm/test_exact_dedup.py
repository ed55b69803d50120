import re
from collections import Counter

import duckdb

from slot_planner.llm import queries
from slot_planner.llm.exact_dedup import (
    _find_duplicate_groups,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.helpers import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    lower_ascii,
    uses_python_udf,
)


def brute_force_dedup(rows):
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if lower_ascii(other_text) == lower_ascii(text)
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = Counter(conn.execute(queries.EXACT_DEDUP_SQL).fetchall())
    result_df = queries.exact_dedup(spark, sample_dir)
    assert row_multiset(result_df) == expected
    assert not uses_python_udf(result_df)


def test_text_is_not_shuffled_when_duplicates_exceed_broadcast_threshold(
    spark, sample_dir, as_if_large, capsys
):
    queries.exact_dedup(spark, sample_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not re.search(
        r"\b(text|given_1)#", " ".join(shuffle_inputs)
    )


def test_marking_edge_cases_matches_brute_force(odd_docs, either_size):
    marked_df = mark_exact_duplicates(odd_docs)
    expected = Counter((*row, "mine") for row in brute_force_dedup(EDGE_CASE_DOCUMENTS))
    assert (
        row_multiset(marked_df, "doc_id", "keep_id", "group_size", "kept", "digest")
        == expected
    )


def test_drop_duplicates_keeps_one_full_row_per_text(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    expected_rows = {
        row
        for row, dedup_result in zip(
            EDGE_CASE_DOCUMENTS, brute_force_dedup(EDGE_CASE_DOCUMENTS)
        )
        if dedup_result[-1]
    }
    assert deduplicated_df.columns == odd_docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "text", "kept") == Counter(
        (*row, "mine") for row in expected_rows
    )


def test_hashes_only_texts_with_matching_length_and_prefix(spark):
    rows = [(1, "alone in length"), (2, "abcd-1"), (3, "ABCD-2"), (4, "wxyz-1")]
    hashed_df, groups_df = _find_duplicate_groups(
        make_documents(spark, rows), prefix_chars=4
    )
    assert row_multiset(hashed_df.filter("digest IS NOT NULL"), "doc_id") == Counter(
        [(2,), (3,)]
    )
    assert groups_df.isEmpty()


def test_handles_empty_input(no_docs):
    assert mark_exact_duplicates(no_docs).isEmpty()
