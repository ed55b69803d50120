"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Each distinct text is a node. Nodes with close signatures share a key (see ``MultiIndex``), and get an
edge if their full shingle sets confirm the match. The connected components are the same as if every such
pair were checked, but pairs are never enumerated, because a hot key may cover a third of all nodes:

1. Each key's *pivot* is its node that shares the most keys with other nodes, which in a cluster of
   edited copies is the original. The nodes of all keys with the same pivot form its candidate *pool*.
2. Each pivot is compared with its pool. This takes linear work and connects almost all duplicates.
3. Members of a pool that are still in different components are compared pairwise.

Both comparisons run in tiles of bounded size, on signatures first. Texts are shuffled only to the tiles
in which their signature is close to another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from slot_planner.arguments import require_columns, require_fraction, require_integer
from slot_planner.llm.batches import (
    binary_to_matrix,
    map_column,
    get_offsets,
    matrix_to_binary,
)
from slot_planner.llm.columns import (
    fingerprint,
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from slot_planner.llm.minhash import MultiIndex, ShingleSets
from slot_planner.llm.selection import break_ties, probably_listed
from slot_planner.llm.tiles import TILE_TYPE, tile_slices, build_tiles
from slot_planner.operators.graphs import connected_components
from slot_planner.operators.joins import lookup_join
from slot_planner.scratch import Materializer, stage_to_parquet, workspace
from slot_planner.tuning import shuffle_partitions

LEAST_RECALL = 0.99
# Limit each block to about 6 MB of text and about a thousand texts.
BLOCK_WEIGHT, WEIGHT_PER_TEXT = 6_000_000, 6_000
KEPT = "tied IS NULL OR doc_id <=> component_id"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles meet the Jaccard ``similarity`` threshold."""

    shingle_words: int = 5
    similarity: float = 0.8
    index: MultiIndex = MultiIndex()


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text with too few words is a
    single shingle; a null, empty or blank text has no shingles and matches nothing. Duplicate rows
    get the same result, and null ids sort last. Other columns are ignored. Empty input gives empty
    output.
    """
    sketches = stage_to_parquet(_compute_signatures(docs, config), "signatures")
    labeled_docs = lookup_join(
        sketches.drop("signature"),
        _find_duplicate_components(docs, sketches, config),
        "text_key",
        "left",
    )
    return labeled_docs.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        f"{KEPT} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to the one row per component that ``near_duplicates`` keeps, with all columns unchanged.

    If several rows of a component tie for the smallest id, the row that sorts first is kept.
    """
    with workspace(docs.sparkSession, "signatures") as materialize:
        components = _find_duplicate_components(
            docs, materialize(_compute_signatures(docs, config)), config
        )
    keyed_docs = docs.select(
        *alias_passthrough_columns(docs),
        "doc_id",
        fingerprint(text_or_empty()).alias("text_key"),
    )
    deduplicated = lookup_join(keyed_docs, components, "text_key", "left").filter(KEPT)
    if not components.filter("tied").isEmpty():
        deduplicated = break_ties(deduplicated, expr("tied <=> true"), "component")
    return restore_passthrough_columns(deduplicated, docs)


def _fingerprint_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        fingerprint(text_or_empty()).alias("text_key"),
        text_or_empty().alias("text"),
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    require_columns(docs, ["doc_id", "text"])
    require_integer(config.shingle_words, "shingle_words", minimum=1)
    require_fraction(config.similarity, "similarity")
    if config.index.recall(config.similarity) < LEAST_RECALL:
        raise ValueError(
            f"the index would miss pairs of similarity {config.similarity}: use smaller chunks"
        )

    def compute_sketches(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        shingle_sets = ShingleSets.of(texts, config.shingle_words)
        return [
            shingle_sets.sizes,
            matrix_to_binary(config.index.signatures(shingle_sets)),
        ]

    texts = _fingerprint_texts(docs).withColumn(
        "weight", octet_length("text") + WEIGHT_PER_TEXT
    )
    return map_column(
        texts, "text", compute_sketches, "n_shingles long, signature binary"
    )


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``component``, ``component_id`` and ``tied`` for each text in a component with multiple rows.

    ``tied`` is true if several rows share the component's smallest id.
    """
    with workspace(docs.sparkSession, "near-duplicates") as materialize:
        nodes = materialize(_build_nodes(sketches))
        pools = materialize(_build_candidate_pools(nodes, config.index, materialize))
        candidate_nodes = materialize(nodes.join(pools, "node", "semi"))
        text_keys = candidate_nodes.select(
            struct("text_key", "first.doc_id").alias("key"), "node"
        )
        texts = _fingerprint_texts(docs).select(
            struct("text_key", "doc_id").alias("key"), "text"
        )
        texts = lookup_join(
            probably_listed(texts, text_keys, ["key"]), text_keys, "key"
        ).drop("key")
        texts = materialize(texts.distinct())

        def find_edges(members: DataFrame) -> DataFrame:
            candidates = materialize(
                _hamming_filter(members.join(candidate_nodes, "node"), config.index)
            )
            return materialize(
                _verify_candidates(
                    candidates.join(
                        probably_listed(texts, candidates, ["node"]), "node"
                    ),
                    config,
                )
            )

        pivot_edges = find_edges(
            pools.selectExpr("*", "node AS component", "node != group AS settled")
        )
        labels = connected_components(pivot_edges)
        cross_component_edges = find_edges(
            materialize(_find_multi_component_pools(pools, labels))
        )
        if not cross_component_edges.isEmpty():
            labels = connected_components(pivot_edges.union(cross_component_edges))

        labeled_nodes = _with_component_labels(
            nodes.select("node", "text_key", "first", "rows"), labels
        )
        id_counts = labeled_nodes.groupBy("component", "first.doc_id")
        id_counts = id_counts.agg(
            F.sum("first.rows").alias("ties"), F.sum("rows").alias("rows")
        )
        components = id_counts.groupBy("component").agg(
            F.min("doc_id").alias("component_id"),
            expr("min(struct(isnull(doc_id), doc_id, ties)).ties > 1 AS tied"),
            F.sum("rows").alias("rows"),
        )
        duplicate_components = components.filter("rows > 1").drop("rows")
        return stage_to_parquet(
            lookup_join(
                labeled_nodes.select("text_key", "component"),
                duplicate_components,
                "component",
            ),
            "components",
        )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one numbered node per distinct non-blank text.

    ``rows`` is the text's row count, and ``first`` holds its smallest id and that id's row count.
    """
    text_columns = ["text_key", "weight", "signature"]
    id_counts = (
        sketches.filter("n_shingles > 0")
        .groupBy(*text_columns, "doc_id")
        .agg(count("*").alias("rows"))
    )
    nodes = id_counts.groupBy(*text_columns).agg(
        expr("min(struct(isnull(doc_id) AS nameless, doc_id, rows)) AS first"),
        F.sum("rows").alias("rows"),
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _build_candidate_pools(
    nodes: DataFrame, index: MultiIndex, materialize: Materializer
) -> DataFrame:
    """Return one row per pivot (``group``) and ``node`` in its pool, including the pivot itself."""

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=1024):
                keys = index.keys(binary_to_matrix(chunk["signature"], np.uint8))
                yield pa.record_batch(
                    {
                        "key": keys.ravel(),
                        "node": np.repeat(chunk["node"], keys.shape[1]),
                    }
                )

    # Signatures are small but explode into many keys, so the partitions must not be coalesced by size.
    signatures = nodes.select("node", "signature").repartition(
        shuffle_partitions(nodes.sparkSession), "node"
    )
    node_keys = signatures.mapInArrow(explode_keys, "key long, node long")
    shared_keys = stage_to_parquet(
        node_keys.groupBy("key").count().filter("count > 1"), "shared-keys"
    )
    node_keys = lookup_join(
        materialize(probably_listed(node_keys, shared_keys, ["key"])),
        shared_keys,
        "key",
    )
    node_keys = materialize(
        node_keys.select(
            "key",
            "node",
            F.sum("count").over(Window.partitionBy("node")).alias("reach"),
        )
    )
    pivots = node_keys.groupBy("key").agg(
        expr("max(struct(reach, node)).node AS group")
    )
    return lookup_join(node_keys, pivots, "key").select("group", "node").distinct()


def _with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(nodes, labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_multi_component_pools(pools: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the non-pivot members of pools that span several components, marking the largest as ``settled``."""
    members = _with_component_labels(pools.filter("node != group"), labels)
    pool_stats = members.groupBy("group", "component").count().groupBy("group")
    pool_stats = pool_stats.agg(
        expr("max(struct(count, component)).component AS largest"),
        count("*").alias("components"),
    )
    members = lookup_join(members, pool_stats.filter("components > 1"), "group")
    return members.selectExpr(
        "group", "node", "component", "component = largest AS settled"
    )


def _hamming_filter(members: DataFrame, index: MultiIndex) -> DataFrame:
    """Return, per tile, the members within the Hamming radius of a member of another component.

    ``partners`` is the number of such neighbors in the tile.
    """

    def count_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch[side].flatten() for side in ("left", "right")]
            signatures = [
                binary_to_matrix(side.field("signature"), np.uint8) for side in sides
            ]
            components = [side.field("component").to_numpy() for side in sides]
            neighbor_counts = [np.zeros(len(side), np.int64) for side in sides]
            for left, right, same_block in tile_slices(batch):
                is_close = index.are_close(signatures[0][left], signatures[1][right])
                is_close &= components[0][left, None] != components[1][right]
                neighbor_counts[0][left] = is_close.sum(axis=1)
                neighbor_counts[1][right] = 0 if same_block else is_close.sum(axis=0)
            for name, side, counts in zip(("left", "right"), sides, neighbor_counts):
                tile = batch["tile"].take(
                    np.repeat(np.arange(len(batch)), np.diff(get_offsets(batch[name])))
                )
                yield pa.record_batch(
                    {"tile": tile, "member": side, "partners": counts}
                ).filter(counts > 0)

    member = struct("node", "component", "signature").alias("member")
    members = members.select("group", "settled", "weight", member)
    schema = f"tile {TILE_TYPE}, member {members.schema['member'].dataType.simpleString()}, partners long"
    return (
        build_tiles(members, BLOCK_WEIGHT)
        .mapInArrow(count_neighbors, schema)
        .select("tile", "member.*", "partners")
    )


def _verify_candidates(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify each tile's candidates by exact Jaccard similarity, and return enough edges to connect all matches."""
    threshold = Fraction(config.similarity).limit_denominator(10**6)

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        components = tile["component"].to_numpy().copy()
        signatures = binary_to_matrix(tile["signature"].combine_chunks(), np.uint8)
        shingle_sets = ShingleSets.ranked(tile.to_batches(), config.shingle_words)
        sizes = shingle_sets.sizes
        unvisited = np.ones(len(nodes), bool)
        edges = []
        for query_index in np.argsort(-tile["partners"].to_numpy()):
            candidate_indices = np.flatnonzero(components != components[query_index])
            if not len(candidate_indices):
                break
            unvisited[query_index] = False
            candidate_indices = candidate_indices[unvisited[candidate_indices]]
            candidate_indices = candidate_indices[
                config.index.are_close(
                    signatures[[query_index]], signatures[candidate_indices]
                )[0]
            ]
            overlaps = shingle_sets.overlaps(query_index, candidate_indices)
            matches = candidate_indices[
                overlaps * threshold.denominator
                >= (sizes[query_index] + sizes[candidate_indices] - overlaps)
                * threshold.numerator
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            edges += [
                (nodes[query_index], neighbor)
                for neighbor in nodes[matches[first_indices]]
            ]
            components[np.isin(components, matched_components)] = components[
                query_index
            ]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "other"]
        )

    return candidates.groupBy("tile").applyInArrow(
        build_spanning_forest, "node long, other long"
    )
