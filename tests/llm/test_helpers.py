from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from slot_planner.llm import batches, selection
from slot_planner.llm.batches import TokenizedTexts, chunks
from slot_planner.llm.sums import sum_over_partitions
from slot_planner.llm.tiles import build_tiles
from tests.llm.corpus import lower_ascii, split_words


@given(st.lists(st.text("aB é\t\n\x0b\x0c\r\x1c\x85\xa0", max_size=12), min_size=2))
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(texts)[1:])
    actual = [
        tokenized.distinct.take(codes).cast(pa.string()).to_pylist()
        for codes in np.split(tokenized.codes, tokenized.offsets)
    ]
    assert actual[1:-1] == [split_words(lower_ascii(text)) for text in texts[1:]]


def test_chunking_never_splits_a_text(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_SIZE", 4)
    batch = pa.record_batch({"text": ["ab", "cd", "a long one", "", "e"]})
    assert [chunk["text"].to_pylist() for chunk in chunks([batch])] == [
        ["ab", "cd"],
        ["a long one"],
        ["", "e"],
    ]


def test_bounded_tiles_cover_each_pair_once_unless_both_members_are_settled(spark):
    members_df = spark.range(400).selectExpr(
        "id % 2 AS group", "id >= 60 AS settled", "1 AS weight", "struct(id AS node)"
    )
    pair_counts = Counter()
    for tile, left, right in build_tiles(
        members_df.toDF("group", "settled", "weight", "member"), 10
    ).collect():
        assert max(len(left), len(right)) < 25
        pairs = (
            combinations(left, 2)
            if tile.low == tile.high
            else ((a, b) for a in left for b in right)
        )
        pair_counts.update(tuple(sorted((a.node, b.node))) for a, b in pairs)
    assert pair_counts == Counter(
        (i, j) for i, j in combinations(range(400), 2) if i < 60 and i % 2 == j % 2
    )


def test_bitmap_at_capacity_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(selection, "BITMAP_ROWS", 1)
    matched_ids = {
        row.id
        for row in selection.probably_listed(
            spark.range(2000), spark.range(100), ["id"]
        ).collect()
    }
    assert set(range(100)) < matched_ids and len(matched_ids) < 1000


def test_matrices_are_summed_over_all_partitions(spark):
    def accumulate_counts(matrix, batch):
        np.add.at(matrix, (batch["id"].to_numpy() % 2, batch["id"].to_numpy() % 3), 1)

    assert sum_over_partitions(
        spark.range(0, 60, 1, 5), (3, 3), accumulate_counts
    ).tolist() == [[10] * 3, [10] * 3, [0] * 3]
