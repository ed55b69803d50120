from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from slot_planner.llm.queries import read_corpus_table
from slot_planner.scratch import stage_to_parquet
from tests.helpers import make_arrow_table, read_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, lower_ascii, split_words
from tests.llm.test_near_dedup import brute_force_dedup


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    schema, stage_outputs = docs.dtypes, []
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_to_parquet(apply_stage(spark, docs, sample_dir), name)
        assert docs.dtypes == schema
        stage_outputs.append([(row.doc_id, row.text) for row in docs.collect()])
    quality_filtered, exact_deduped, near_deduped, mixed = stage_outputs

    labels = read_rows(sample_dir, "labels")
    assert sum(
        (label["doc_id"] in dict(quality_filtered)) == label["quality"]
        for label in labels
    ) > 0.95 * len(labels)
    assert sorted(exact_deduped) == sorted(
        {
            lower_ascii(text): (doc_id, text)
            for doc_id, text in sorted(quality_filtered)
        }.values()
    )
    assert sorted(near_deduped) == sorted(
        row
        for row, result in zip(exact_deduped, brute_force_dedup(exact_deduped, 5))
        if result[-1]
    )
    assert len(quality_filtered) > len(exact_deduped) > len(near_deduped)

    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.005) and not Counter(
        mixed
    ) - Counter(near_deduped * 2)
    encoded = (
        corpus_pipeline.encode_texts(spark, docs, sample_dir)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert sorted(encoded) == sorted(
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    )


@pytest.mark.parametrize("has_rows", [True, False])
def test_pipeline_handles_edge_cases_and_empty_input(
    spark, odd_docs, tmp_path, has_rows
):
    docs = odd_docs.filter(lit(has_rows)).withColumn("source", lit(None).cast("string"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        make_arrow_table([], "doc_id long, quality int"), tmp_path / "labels.parquet"
    )
    rows = (
        corpus_pipeline.run_pipeline(spark, str(tmp_path))
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    duplicate_ids = {1, 4, 12, 2**63 - 1}
    expected_rows = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if has_rows and row[0] not in duplicate_ids and row != (None, "One")
    ]
    assert set(rows) == {
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected_rows
    }
    assert set(Counter(rows).values()) <= {1, 2}
