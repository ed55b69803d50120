"""Byte-level BPE encoding and decoding that matches the output of tiktoken.

Each pre-tokenized piece starts as single bytes, and the lowest-ranked adjacent pair is merged until
no merges remain. A segment tree over the byte positions stores ``rank * width + position`` for the
pair starting at each position, so its root identifies the leftmost lowest-ranked pair. Each merge
updates three leaves, so a piece of n bytes takes O(n log n). No shuffle is required, and each
distinct piece is encoded only once per chunk.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from slot_planner.llm.batches import (
    get_text_bytes,
    map_column,
    map_texts,
    lengths_to_offsets,
    get_offsets,
    lookup_indices,
    get_segment_indices,
)
from slot_planner.llm.columns import text_or_empty
from slot_planner.llm.splitting import RegexSplitter

# Pre-tokenization regex for the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EMPTY = -1
NO_RANK = (1 << 31) - 1
# Pieces shorter than these widths are merged in vectorized batches sized to fit the CPU cache.
TREE_WIDTHS = (4, 8, 16, 32, 64, 128, 256)
LEAVES_PER_BATCH = 1 << 16


class BytePairCodec:
    """BPE codec over a ranked vocabulary, which must include all 256 single bytes. A token's rank is its id."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must hold all 256 single bytes")
        self.split = RegexSplitter(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            (ranks[token[:split_pos]] << 32) + ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.pair_ranks = np.array([*merges.values(), NO_RANK])
        self._merges: dict[int, int] | None = None

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = self.split(texts)
        dict_encoded = pieces.flatten().dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(EMPTY).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(get_offsets(id_lists), tokens), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as a list of token ids.

        During merging, a token's id is stored at its first byte position and ``EMPTY`` at the rest.
        """
        offsets = get_offsets(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = self.byte_ids[get_text_bytes(pieces)]

        # A piece found in the vocabulary maps directly to its token, even if merges would not produce it.
        vocab_ids = lookup_indices(pieces, self.tokens)
        is_token = (vocab_ids >= 0) & (lengths > 0)
        ids[np.repeat(is_token, lengths)] = EMPTY
        ids[starts[is_token]] = vocab_ids[is_token]

        for width in TREE_WIDTHS:
            bucket = np.flatnonzero(
                ~is_token & (lengths >= width // 2) & (lengths < width)
            )
            for batch_start in range(0, len(bucket), LEAVES_PER_BATCH // width):
                batch = bucket[batch_start : batch_start + LEAVES_PER_BATCH // width]
                positions = get_segment_indices(starts[batch], lengths[batch])
                data_mask = (np.arange(width) < lengths[batch, None]).ravel()
                padded = np.full(len(data_mask), EMPTY)
                padded[data_mask] = ids[positions]
                ids[positions] = self._merge_side_by_side(padded, width)[data_mask]
        for piece_index in np.flatnonzero(~is_token & (lengths >= TREE_WIDTHS[-1])):
            span = slice(offsets[piece_index], offsets[piece_index + 1])
            ids[span] = self._merge_long_piece(ids[span])

        is_token_start = ids != EMPTY
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token_start)[offsets],
            ids[is_token_start].astype(np.int32),
        )

    def _merge_side_by_side(self, ids: np.ndarray, width: int) -> np.ndarray:
        """Apply vectorized BPE merges to a batch of pieces padded to ``width``.

        Each piece has its own segment tree and gets one merge per iteration. Its last position is
        always padding and acts as the sentinel for both ends of the piece.
        """

        def compute_leaf_keys(positions: np.ndarray) -> np.ndarray:
            pair_indices = self.pairs.get_indexer(
                (ids[positions] << 32) + ids[next_pos[positions]]
            )
            return self.pair_ranks[pair_indices] * width + (positions & (width - 1))

        position_grid = np.arange(len(ids)).reshape(-1, width)
        next_pos = np.roll(position_grid, -1, axis=1).ravel()
        prev_pos = np.roll(position_grid, 1, axis=1).ravel()
        trees = np.zeros((len(position_grid), 2 * width), np.int64)
        trees[:, width:] = compute_leaf_keys(position_grid.ravel()).reshape(-1, width)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        trees = trees.ravel()

        starts = position_grid[:, 0]
        while len(starts := starts[trees[2 * starts + 1] < NO_RANK * width]):
            tree_offsets = 2 * starts
            root_keys = trees[tree_offsets + 1]
            left_pos = starts + (root_keys & (width - 1))
            right_pos = next_pos[left_pos]
            ids[left_pos], ids[right_pos] = root_keys // width, EMPTY
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[left_pos]] = left_pos
            for changed_pos in (right_pos, left_pos, prev_pos[left_pos]):
                nodes = changed_pos - starts + width
                min_keys = compute_leaf_keys(changed_pos)
                for _ in range(width.bit_length() - 1):
                    flat_indices = tree_offsets + nodes
                    trees[flat_indices] = min_keys
                    min_keys = np.minimum(min_keys, trees[flat_indices ^ 1])
                    nodes >>= 1
                trees[tree_offsets + 1] = min_keys
        return ids

    def _merge_long_piece(self, byte_ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one long piece in pure Python, since per-step NumPy overhead would dominate.

        A piece can span an entire text, so state is kept in packed arrays: 40 bytes per input byte.
        """
        if self._merges is None:
            self._merges = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
        merges, width = self._merges, len(byte_ids) + 1
        ids = array("q", np.append(byte_ids, EMPTY).tobytes())
        next_pos = array("q", range(1, width + 1))
        prev_pos = array("q", range(-1, width - 1))
        next_pos[-1], prev_pos[0] = 0, width - 1

        def compute_leaf_key(position: int) -> int:
            return (
                merges.get((ids[position] << 32) + ids[next_pos[position]], NO_RANK)
                * width
                + position
            )

        tree = array("q", [0]) * width
        tree.extend(map(compute_leaf_key, range(width)))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < NO_RANK * width:
            rank, left_pos = divmod(tree[1], width)
            right_pos = next_pos[left_pos]
            ids[left_pos], ids[right_pos] = rank, EMPTY
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[left_pos]] = left_pos
            for changed_pos in (right_pos, left_pos, prev_pos[left_pos]):
                node = changed_pos + width
                min_key = compute_leaf_key(changed_pos)
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    min_key = min(min_key, tree[node ^ 1])
                    node >>= 1
        return np.frombuffer(ids, np.int64)[:-1]


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, without truncation or special tokens.

    Null or empty text produces an empty list, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, so duplicates and null ``doc_id`` values are preserved. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    return map_texts(
        _sanitize_utf8(docs),
        lambda texts: [codec.encode(texts)],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` to bytes, returning ``doc_id`` and ``decoded`` for each row.

    A null list decodes to empty bytes. A list containing a null or out-of-vocabulary id decodes to null.
    """
    return map_column(
        encoded_df.select("doc_id", "token_ids"),
        "token_ids",
        lambda ids: [codec.decode(ids)],
        "decoded binary",
    )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded``.

    Token ids are packed as little-endian unsigned 32-bit integers, the format used for training.
    """

    def round_trip(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        ids = codec.encode(texts)
        offsets = get_offsets(ids)
        packed = [
            segment.tobytes()
            for segment in np.split(
                ids.flatten().to_numpy().astype("<u4"), offsets[1:-1]
            )
        ]
        return [np.diff(offsets), pa.array(packed, pa.binary()), codec.decode(ids)]

    return map_texts(
        _sanitize_utf8(docs),
        round_trip,
        "n_tokens long, packed_ids binary, decoded binary",
    )


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
