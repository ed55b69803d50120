"""Mix sources to target weights, where a document may belong to several sources.

Documents are aggregated by their *pattern*, the set of their sources, and a min-cost flow decides
how many words each pattern contributes to each source. A pattern's documents are then ordered by a
seeded hash, repeated for each epoch, and its sources are assigned consecutive ranges of that sequence.
The plan stores only the *cuts* between the ranges. Each document can therefore be sampled from its
own hash alone, and applying a mix never shuffles the text.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    json_array_length,
    lit,
    pmod,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from slot_planner.arguments import require_columns, require_integer
from slot_planner.functions.columns import quote_identifier
from slot_planner.llm.columns import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
    word_count,
)
from slot_planner.llm.flow import (
    Flows,
    SourcePattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from slot_planner.scratch import stage_to_parquet

# Limits the size of the flow problem, and therefore of every table broadcast in this module.
MAX_MEMBERSHIPS = 500_000
DRAWS = 1 << 62
LEAST_BUCKET_ROWS = 4096

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: ``targets`` per source, word ``flows`` from patterns to sources, and the ``cuts``.

    ``sized`` has ``doc_id``, ``pattern`` and ``size`` for each row the plan was built from.
    """

    sources: str
    seed: int
    sized: DataFrame
    targets: DataFrame
    flows: Flows
    cuts: DataFrame

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each row.

        Columns are ``doc_id``, ``sources``, ``size``, ``taken_for`` (each copy's source) and ``taken`` (words sampled).
        """
        return self._with_copies(self.sized).selectExpr(
            "doc_id",
            "from_json(pattern, 'array<string>') AS sources",
            "size",
            "taken_for",
            "size * size(taken_for) AS taken",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and all columns unchanged."""
        df = docs.select(
            *alias_passthrough_columns(docs),
            "doc_id",
            _source_pattern(docs, self.sources),
        )
        return restore_passthrough_columns(
            self._with_copies(df).withColumn("copy", explode("taken_for")), docs
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        """Add ``taken_for``, attributing each copy to the source of the first cut that follows it."""
        is_before_cut = "cut -> epoch < cut.epoch OR epoch = cut.epoch AND (draw < cut.draw OR draw <=> cut.filler)"
        following_cuts = f"transform(sequence(0L, element_at(cuts, -1).epoch), epoch -> filter(cuts, {is_before_cut}))"
        assigned_sources = f"transform(filter({following_cuts}, ahead -> size(ahead) > 0), ahead -> ahead[0].source)"
        df = df.withColumn("draw", _sampling_hash(self.seed)).join(
            broadcast(self.cuts), "pattern", "left"
        )
        return df.withColumn(
            "taken_for", expr(f"coalesce({assigned_sources}, array())")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 2,
    sources: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus size, sampling each document at most ``max_epochs`` times.

    Column ``sources`` holds a source or an array of them. ``weights`` maps sources to weights, or is a
    callable that builds that mapping from the list of sources, sorted by code point with null last.
    A source without a weight is not sampled. ``size`` defaults to the word count of the full ``text``.

    Documents are never split, so a source deviates from its flow by at most half a document per cut,
    and usually by far less. Null is a valid source; a row with a null or empty array has no source and
    is never sampled. A null or empty text has size 0. Rows of a pattern that share an id, including null,
    are counted individually and sampled together. Other columns are ignored. Empty input gives an empty
    mix. The plan does not depend on row order or partitioning.
    """
    require_columns(docs, ["doc_id", sources])
    require_integer(max_epochs, "max_epochs", minimum=1)
    if not share >= 0:
        raise ValueError(f"share must not be negative, but is {share!r}")
    spark = docs.sparkSession
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    doc_sizes = stage_to_parquet(
        docs.select("doc_id", _source_pattern(docs, sources), size.alias("size")),
        "sizes",
    )

    totals = _pattern_totals(doc_sizes)
    source_sizes: Counter[Source] = Counter()
    for pattern, total in totals.items():
        source_sizes.update(dict.fromkeys(pattern, total.size))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    targets = compute_capped_targets(
        source_sizes,
        weights,
        share * sum(total.size for total in totals.values()),
        max_epochs,
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flows = solve_min_cost_flow(
        {pattern: total.size for pattern, total in totals.items()}, quotas, max_epochs
    )

    range_ends = [
        (total.pattern, _bucket_count(total.rows), source, *divmod(end - 1, total.size))
        for pattern, total in totals.items()
        for source, end in zip(flows[pattern], accumulate(flows[pattern].values()))
    ]
    range_ends = _create_local_dataframe(
        spark,
        range_ends,
        "pattern string, buckets long, source string, epoch long, last_word long",
    )
    targets = [
        (source, source_sizes[source], target) for source, target in targets.items()
    ]
    targets = _create_local_dataframe(
        spark, targets, "source string, source_size long, target double"
    )
    return MixPlan(
        sources,
        seed,
        doc_sizes,
        targets,
        flows,
        stage_to_parquet(_find_cut_points(doc_sizes, range_ends, seed), "cuts"),
    )


def _create_local_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame through Arrow so that it is a local relation, which can be read without running a task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def _source_pattern(docs: DataFrame, name: str) -> Column:
    sources = col(quote_identifier(name))
    sources = (
        sources if isinstance(docs.schema[name].dataType, ArrayType) else array(sources)
    )
    sources = coalesce(sources.cast("array<string>"), array())
    return to_json(array_sort(array_distinct(sources))).alias("pattern")


def _bucket_count(n_rows: int) -> int:
    return max(1, min(n_rows // LEAST_BUCKET_ROWS, isqrt(n_rows)))


def _sampling_hash(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), lit(DRAWS))


def _pattern_totals(doc_sizes: DataFrame) -> dict[SourcePattern, Row]:
    totals = stage_to_parquet(
        doc_sizes.groupBy("pattern").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        ),
        "patterns",
    )
    n_memberships = totals.agg(F.sum(json_array_length("pattern"))).first()[0] or 0
    if n_memberships > MAX_MEMBERSHIPS:
        raise ValueError(
            f"the patterns name {n_memberships} sources in all; merge sources to get to {MAX_MEMBERSHIPS}"
        )
    return {
        tuple(json.loads(total.pattern)): total for total in sorted(totals.collect())
    }


def _find_cut_points(
    doc_sizes: DataFrame, range_ends: DataFrame, seed: int
) -> DataFrame:
    """Return, for each pattern, the ``cuts`` at which its source ranges end.

    A pattern of n rows is aggregated into about sqrt(n) hash buckets. Only buckets that contain a
    range end are sorted, so even for the largest pattern a task handles only one bucket at a time.
    """

    def find_cut(bucket: pa.Table) -> pa.Table:
        """Cut before the first document that exceeds the target, and pick the ``filler`` closest to the shortfall."""
        bucket = bucket.sort_by("draw")
        hashes = bucket["draw"].to_numpy()
        sizes = bucket["size"].to_numpy()
        target_size = bucket["wanted"][0].as_py()
        cut_index = np.searchsorted(np.cumsum(sizes), target_size, side="right")
        shortfall = target_size - sizes[:cut_index].sum()
        abs_errors = np.abs(sizes[cut_index:] - shortfall)
        filler_hash = (
            hashes[cut_index + abs_errors.argmin()]
            if abs_errors.min(initial=shortfall) < shortfall
            else None
        )
        cut_row = bucket.select(["pattern", "epoch", "last_word", "source"]).slice(0, 1)
        cut_row = cut_row.append_column(
            "draw", [[np.append(hashes, hashes[-1] + 1)[cut_index]]]
        )
        return cut_row.append_column("filler", pa.array([filler_hash], pa.int64()))

    bucketed_docs = doc_sizes.join(
        broadcast(range_ends.select("pattern", "buckets").distinct()), "pattern"
    )
    bucketed_docs = bucketed_docs.withColumn("draw", _sampling_hash(seed)).withColumn(
        "bucket", expr(f"draw div ({DRAWS} div buckets + 1)")
    )
    bucket_totals = bucketed_docs.groupBy("pattern", "bucket").agg(
        F.sum("size").alias("words")
    )
    bucket_totals = bucket_totals.withColumn(
        "before", expr("sum(words) OVER (PARTITION BY pattern ORDER BY bucket) - words")
    )
    range_ends = bucket_totals.join(broadcast(range_ends), "pattern").withColumn(
        "wanted", expr("last_word + 1 - before")
    )
    range_ends = range_ends.where("wanted BETWEEN 1 AND words").drop(
        "buckets", "words", "before"
    )
    boundary_docs = bucketed_docs.join(broadcast(range_ends), ["pattern", "bucket"])
    boundary_docs = boundary_docs.groupBy(*range_ends.columns, "draw").agg(
        F.sum("size").alias("size")
    )
    cuts = boundary_docs.groupBy("pattern", "epoch", "last_word").applyInArrow(
        find_cut,
        "pattern string, epoch long, last_word long, source string, draw long, filler long",
    )
    sorted_cuts_expr = "sort_array(collect_list(struct(epoch, last_word, source, draw, filler))) AS cuts"
    return cuts.groupBy("pattern").agg(expr(sorted_cuts_expr))
