from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from slot_planner.llm import mixing, queries
from slot_planner.llm.flow import (
    COST_STEPS_PER_EPOCH,
    compute_capped_targets,
    solve_min_cost_flow,
)
from slot_planner.llm.mixing import plan_mix
from tests.helpers import row_multiset, physical_plan, read_rows, table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, split_words


def test_query_meets_source_targets(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}
    sizes = Counter()
    for doc in docs_by_id.values():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    capped_targets = {}
    for _ in sizes:
        rate = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights[name] for name in sizes.keys() - capped_targets
        )
        capped_targets |= {
            source: 2 * size
            for source, size in sizes.items()
            if rate * weights[source] > 2 * size
        }
    targets = {
        source: rate * weight for source, weight in weights.items()
    } | capped_targets

    sampled_sizes = Counter()
    rows = queries.source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    for row in rows:
        source = docs_by_id[row.doc_id]["source"]
        assert (row.size, row.source_size) == (
            len(split_words(docs_by_id[row.doc_id]["text"])),
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_excess_is_redistributed_until_no_target_exceeds_cap():
    targets = compute_capped_targets(
        {"a": 10, "b": 30, "c": 160, "d": 5},
        {"a": 2, "b": 1, "c": 1},
        200,
        max_epochs=2,
    )
    assert targets == {"a": 20, "b": 60, "c": 120, "d": 0}


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "c", "ab", "bc", "ac"]).map(tuple),
        st.integers(0, 2),
        max_size=4,
    ),
    st.fixed_dictionaries({source: st.integers(0, 5) for source in "abc"}),
)
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(arc_flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), flow in zip(arcs, arc_flows):
            outflow[pattern] += flow
            inflow[source] += flow
        if any(
            outflow[pattern] > 2 * size for pattern, size in sizes.items()
        ) or inflow - Counter(quotas):
            return -1, 0
        flow_units = [
            (unit + 1, size)
            for pattern, size in sizes.items()
            for unit in range(outflow[pattern])
        ]
        return sum(arc_flows), sum(
            -unit * COST_STEPS_PER_EPOCH // size for unit, size in flow_units
        )

    flows = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    flow_ranges = (
        range(min(2 * sizes[pattern], quotas[source]) + 1) for pattern, source in arcs
    )
    assert score_flow(
        [flows[pattern].get(source, 0) for pattern, source in arcs]
    ) == max(map(score_flow, product(*flow_ranges)))


def test_overlapping_sources_meet_quotas_regardless_of_partitioning(spark, monkeypatch):
    memberships = [
        ["web"],
        ["web", "news"],
        ["news", "web", "web"],
        ["news", None],
        [],
        None,
    ]
    rows = [
        (doc_id, memberships[doc_id % 6], 5 + doc_id % 31) for doc_id in range(3000)
    ]
    docs_df = table(spark, rows, "doc_id long, tags array<string>, tokens int")
    mix_options = {
        "weights": {"web": 2, "news": 3, None: 1},
        "share": 0.9,
        "sources": "tags",
        "size": col("tokens"),
    }
    monkeypatch.setattr(mixing, "LEAST_BUCKET_ROWS", 50)
    mix = plan_mix(docs_df, **mix_options)

    decisions = mix.decisions().collect()
    sampled_sizes = Counter()
    copy_counts = defaultdict(set)
    for row in decisions:
        assert set(row.taken_for) <= set(row.sources)
        copy_counts[tuple(row.sources)].add(len(row.taken_for))
        for source in row.taken_for:
            sampled_sizes[source] += row.size
    assert sampled_sizes == pytest.approx(
        {row.source: row.target for row in mix.targets.collect()}, abs=35
    )
    assert copy_counts == {
        ("web",): {1, 2},
        ("news", "web"): {1, 2},
        ("news", None): {1, 2},
        (): {0},
    }

    mixed_df = plan_mix(docs_df.repartition(5), **mix_options).apply(docs_df)
    assert row_multiset(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in decisions for _ in row.taken_for
    )
    assert "Exchange hashpartitioning" not in physical_plan(mixed_df)


def test_edge_case_rows_are_each_sampled_twice_when_budget_exceeds_epoch_cap(odd_docs):
    docs_df = odd_docs.withColumn(
        "source", expr("if(doc_id % 2 = 0, 'quote \" and é', NULL)")
    )
    mix = plan_mix(docs_df, lambda sources: dict.fromkeys(sources, 1), share=5)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert row_multiset(mix.decisions(), "doc_id", "size", "taken") == Counter(
        (*row, 2 * row[1]) for row in sizes
    )
    assert row_multiset(mix.apply(docs_df)) == row_multiset(docs_df.union(docs_df))


def test_handles_empty_input(no_docs):
    assert (
        queries.plan_standard_mix(no_docs.withColumn("source", lit("web")))
        .decisions()
        .isEmpty()
    )
