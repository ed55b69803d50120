"""Near-duplicate detection for embeddings using sorted random projections (Charikar, 2002).

Each pass sorts the vectors by a code of concatenated random hashes and compares each vector with its
neighbours in a sliding window. Pairs verified by exact cosine similarity are merged across passes into
candidate pools. Sorting and windowing use compact sketches; the full vector is fetched only if its
sketch is close to a neighbour's.

In dense regions, a vector's matches can fall outside its window. A window is saturated if the sketches
at its endpoints are still close. Those endpoints join the same pool whether or not they match, which
groups similar vectors across all passes. More diffuse clusters appear as buckets that share a code
prefix and exceed the window size. These are compared exhaustively, and their matches also merge pools.

Matches within each pool are then computed exactly, in bounded-size tiles, without materializing the
full edge list. Vectors within half the threshold angle of their pool's centroid all match each other,
so those comparisons are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from slot_planner.arguments import (
    ColumnNames,
    to_column_names,
    require_columns,
    require_fraction,
    require_integer,
)
from slot_planner.functions.columns import all_not_null, quote_identifiers
from slot_planner.llm.batches import (
    binary_to_matrix,
    map_column,
    get_offsets,
    matrix_to_binary,
)
from slot_planner.llm.columns import fingerprint
from slot_planner.llm.tiles import tile_slices, build_tiles
from slot_planner.llm.vectors import (
    CODE_BITS,
    SKETCH_BITS,
    find_close_neighbours,
    find_component_roots,
    prefix_bits,
    random_hashes,
    sketch_radius,
    normalize_vectors,
)
from slot_planner.operators.graphs import connected_components
from slot_planner.operators.joins import lookup_join
from slot_planner.operators.numbering import with_row_index
from slot_planner.scratch import Materializer, workspace

WINDOWS_PER_CELL = 16
BLOCK_VECTORS = 1024
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SortedNeighbourhoodConfig:
    """The number of sort passes and the minimum number of following vectors each vector is compared with.

    A pair exactly at the threshold is missed with probability below 1 in 10,000, regardless of local
    density. More passes meet this bound with a longer prefix, and therefore smaller buckets to compare.
    """

    count: int = 16
    window: int = 64
    seed: int = 0


def find_embedding_duplicates(
    vectors: DataFrame,
    cosine: float = 0.98,
    within: ColumnNames = (),
    passes: SortedNeighbourhoodConfig = SortedNeighbourhoodConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Two rows match if the double-precision cosine similarity of their ``embedding`` is at least ``cosine``
    and they have the same dimension and ``within`` values. A row matches nothing if a ``within`` column is
    null, or if its vector is null, empty, all zeros, or contains a null or non-finite value. Identical
    vectors, including duplicate rows, match and are processed once. Non-null ids take precedence over
    null ids. Other columns are ignored. Empty input produces empty output.
    """
    within = to_column_names(within)
    require_columns(vectors, ["vec_id", "embedding", *within])
    require_fraction(cosine, "cosine")
    require_integer(passes.count, "the number of passes", minimum=1)
    require_integer(passes.window, "window", minimum=1)

    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    group = xxhash64(size(vector), *quote_identifiers(within))
    key = when(
        all_not_null(within) & _is_finite_nonzero(vector), fingerprint(group, vector)
    )
    rows = vectors.select(
        "vec_id", key.alias("key"), group.alias("group"), vector.alias("vector")
    )

    with workspace(vectors.sparkSession, "vectors") as materialize:
        nodes = rows.filter("key IS NOT NULL").groupBy("key")
        nodes = nodes.agg(
            any_value("group"), any_value("vector"), F.min("vec_id"), F.count("*")
        )
        nodes = nodes.toDF("key", "group", "vector", "first_id", "rows")
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

        edges = _compute_exact_edges(
            lookup_join(
                nodes,
                _build_candidate_pools(nodes, cosine, passes, materialize),
                "node",
            ),
            cosine,
            materialize,
        )
        labels = connected_components(edges.select("node", "other"))
        labelled = lookup_join(nodes.drop("vector"), labels, "node", "left")
        duplicates = materialize(labelled.filter("component IS NOT NULL OR rows > 1"))
        members = duplicates.filter("component IS NOT NULL")
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        duplicates = lookup_join(duplicates, component_ids, "component", "left")
        duplicates = duplicates.join(
            edges.groupBy("node").agg(F.sum("others").alias("others")), "node", "left"
        )
        duplicates = duplicates.selectExpr(
            "key",
            "coalesce(others, 0) + rows - 1 AS n_links",
            "coalesce(component_id, first_id) AS component_id",
        )
        rows = lookup_join(rows.select("vec_id", "key"), duplicates, "key", "left")
    return rows.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "n_links IS NULL OR vec_id <=> component_id AS kept",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _build_candidate_pools(
    nodes: DataFrame,
    cosine: float,
    passes: SortedNeighbourhoodConfig,
    materialize: Materializer,
) -> DataFrame:
    """Assign each candidate ``node`` to a ``pool`` that also contains its matches."""

    def hash_vectors(vectors: pa.Array) -> list[pa.Array]:
        lengths = np.diff(get_offsets(vectors))
        sketches = np.empty((len(vectors), SKETCH_BITS // 8), np.uint8)
        codes = np.empty((len(vectors), passes.count), np.int64)
        for length_mask in lengths == np.unique(lengths)[:, None]:
            unit_vectors = normalize_vectors(vectors.filter(length_mask))
            sketches[length_mask], codes[length_mask] = random_hashes(
                unit_vectors, passes.count, passes.seed
            )
        return [matrix_to_binary(sketches), pa.array(list(codes), pa.list_(pa.int64()))]

    hashed = nodes.select("node", "key", "group", "vector")
    hashed = materialize(
        map_column(hashed, "vector", hash_vectors, "sketch binary, codes array<long>")
    )
    entries = hashed.select(
        "group", posexplode("codes").alias("pass", "code"), "key", "node", "sketch"
    )
    entries = entries.selectExpr(
        "xxhash64(group, pass) AS run", "code", "key.*", "node", "sketch"
    )

    pools = connected_components(_window_edges(entries, nodes, cosine, passes))
    buckets = _find_oversized_buckets(
        entries, pools, prefix_bits(cosine, passes.count), passes.window, materialize
    )
    if not buckets.isEmpty():
        edges = _compare_within_groups(
            materialize(buckets.join(nodes.select("node", "rows", "vector"), "node")),
            cosine,
        )
        pools = connected_components(edges.select("node", "other").union(pools))
    return pools.withColumnRenamed("component", "pool")


def _window_edges(
    entries: DataFrame,
    nodes: DataFrame,
    cosine: float,
    passes: SortedNeighbourhoodConfig,
) -> DataFrame:
    """Return edges connecting all verified neighbour pairs and the endpoints of each saturated window.

    All passes are indexed as one sequence and split into cells that overlap by one window. No neighbour
    pair is lost at a task boundary, and the result does not depend on the input partitioning.
    """

    def select_candidates(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("place").combine_chunks()
        sketches = binary_to_matrix(cell["sketch"].combine_chunks(), np.uint64)
        is_candidate, saturated = np.zeros((2, len(cell)), bool)
        for pairs in find_close_neighbours(
            sketches, cell["run"].to_numpy(), passes.window, sketch_radius(cosine)
        ):
            is_candidate[pairs] = True
            saturated[pairs[0]] = pairs[1] - pairs[0] == passes.window
        return (
            cell.select(["cell", "run", "place", "node"])
            .append_column("saturated", [saturated])
            .filter(is_candidate)
        )

    def verify_candidates(cell: pa.Table) -> pa.Table:
        unit_vectors = normalize_vectors(cell["vector"].combine_chunks())
        positions = cell["place"].to_numpy()
        offsets = positions - positions[:, None]
        is_match = (unit_vectors @ unit_vectors.T >= cosine) & (
            np.abs(offsets) <= passes.window
        )
        is_saturated_end = cell["saturated"].to_numpy()[:, None] & (
            offsets == passes.window
        )
        roots = find_component_roots(
            len(cell), *np.nonzero(is_match | is_saturated_end)
        )
        return pa.table({"node": cell["node"], "other": cell["node"].take(roots)})

    cell_size = WINDOWS_PER_CELL * passes.window
    cells = with_row_index(entries, name="place").selectExpr(
        f"explode(sequence(place div {cell_size}, (place + {passes.window}) div {cell_size})) AS cell",
        *("run", "place", "node", "sketch"),
    )
    schema = "cell long, run long, place long, node long, saturated boolean"
    candidates = cells.groupBy("cell").applyInArrow(select_candidates, schema)
    candidate_vectors = candidates.join(nodes.select("node", "vector"), "node")
    return candidate_vectors.groupBy("cell", "run").applyInArrow(
        verify_candidates, "node long, other long"
    )


def _find_oversized_buckets(
    entries: DataFrame,
    pools: DataFrame,
    bits: int,
    window: int,
    materialize: Materializer,
) -> DataFrame:
    """Return a ``group`` for each bucket (same leading ``bits``) that exceeds a window and spans multiple pools.

    A ``node`` is ``settled`` if it belongs to its bucket's most common pool, whose members are matched
    against each other later anyway.
    """
    prefix = shiftright("code", CODE_BITS - bits) if bits else lit(0)
    members = entries.select(xxhash64("run", prefix).alias("group"), "node")
    members = lookup_join(
        members,
        members.groupBy("group").count().filter(col("count") > window + 1),
        "group",
        "semi",
    )
    members = lookup_join(members, pools, "node", "left")
    members = materialize(
        members.selectExpr("group", "node", "coalesce(component, node) AS pool")
    )
    pool_counts = members.groupBy("group", "pool").count().groupBy("group")
    bucket_stats = pool_counts.agg(
        expr("max(struct(count, pool)).pool AS commonest"), F.count("*").alias("pools")
    )
    members = lookup_join(members, bucket_stats.filter("pools > 1"), "group")
    return materialize(
        members.selectExpr("group", "node", "pool = commonest AS settled")
    )


def _compute_exact_edges(
    members: DataFrame, cosine: float, materialize: Materializer
) -> DataFrame:
    """Compute all matches within each ``pool``, in the format returned by ``_compare_within_groups``."""
    members = materialize(members.selectExpr("pool AS group", "node", "rows", "vector"))
    members = materialize(_with_core_flag(members, cosine))
    core_members = members.filter("settled").drop("vector")
    core_stats = core_members.groupBy("group").agg(
        F.min("node").alias("other"), F.sum("rows").alias("core_rows")
    )
    core_edges = lookup_join(core_members, core_stats, "group").selectExpr(
        "node", "other", "core_rows - rows AS others"
    )
    return materialize(core_edges.union(_compare_within_groups(members, cosine)))


def _compare_within_groups(members: DataFrame, cosine: float) -> DataFrame:
    """Find matches within each ``group``, skipping pairs where both members are ``settled``.

    Each ``node`` gets one row per tile in which it has matches. ``others`` counts the matching input
    rows, and the edges to ``other`` form the same connected components as the full set of matches.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch[side].flatten() for side in ("left", "right")]
            vectors = [side.field("vector") for side in sides]
            nodes, row_counts = (
                [side.field(name).to_numpy() for side in sides]
                for name in ("node", "rows")
            )
            roots, match_counts = (
                [np.zeros(len(side), np.int64) for side in sides] for _ in range(2)
            )
            for left, right, same_block in tile_slices(batch):
                is_match = (
                    normalize_vectors(vectors[0][left])
                    @ normalize_vectors(vectors[1][right]).T
                    >= cosine
                )
                is_match = np.triu(is_match, 1) if same_block else is_match
                if not is_match.any():
                    continue
                match_counts[0][left], match_counts[1][right] = (
                    is_match @ row_counts[1][right],
                    row_counts[0][left] @ is_match,
                )
                tile_nodes, (src, dst) = np.concatenate(
                    [nodes[0][left], nodes[1][right]]
                ), np.nonzero(is_match)
                tile_roots = tile_nodes[
                    find_component_roots(len(tile_nodes), src, len(is_match) + dst)
                ]
                roots[0][left], roots[1][right] = np.split(tile_roots, [len(is_match)])
            for node, root, counts in zip(nodes, roots, match_counts):
                yield pa.record_batch(
                    {"node": node, "other": root, "others": counts}
                ).filter(counts > 0)

    tiles = build_tiles(
        members.selectExpr("*", "1 AS weight", "struct(node, rows, vector) AS member"),
        BLOCK_VECTORS,
    )
    return tiles.mapInArrow(compare_tiles, "node long, other long, others long")


def _with_core_flag(members: DataFrame, cosine: float) -> DataFrame:
    """Add ``settled``, which flags vectors within half the threshold angle of their group's centroid."""

    def dot(left: str, right: str) -> Column:
        return expr(
            f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"
        )

    scale = "array_repeat(double(greatest(array_max(vector), -array_min(vector))), size(vector))"
    scaled = members.withColumn(
        "scaled",
        expr(f"zip_with(vector, {scale}, (value, largest) -> value / largest)"),
    )
    sums = (
        scaled.select("group", posexplode("scaled"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = sums.groupBy("group").agg(
        expr("sort_array(collect_list(struct(pos, total))).total AS centre")
    )
    similarity = try_divide(
        dot("scaled", "centre"), sqrt(dot("scaled", "scaled") * dot("centre", "centre"))
    )
    is_core = (
        similarity >= float(np.sqrt((1 + cosine) / 2)) + ROUNDING_MARGIN
    ).eqNullSafe(True)
    return lookup_join(scaled, centroids, "group").select(
        *members.columns, is_core.alias("settled")
    )
