"""Linear-time greedy WordPiece token counting, without materializing the tokens.

The vocabulary is a byte-level trie with one root for word-initial pieces and one for continuation
pieces. When a byte has no transition, the node's failure link gives the state to resume from after
popping the longest matching pieces, and its pop count gives the number of pieces popped
(LinMaxMatch; Song et al., 2021). Matching therefore never backtracks over the input.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from slot_planner.llm.batches import TokenizedTexts, map_texts

WORD_START, CONTINUATION, NOWHERE = 0, 1, -1
UNKNOWN = 0


class WordPieceAutomaton:
    """Counts the pieces in a word using greedy longest-match-first tokenization."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ) -> None:
        """An empty initial piece is a bare word marker: a separate token that any continuation piece can follow."""
        self.children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(CONTINUATION, piece) for piece in continuation_pieces if piece
        }
        self.failure = [
            CONTINUATION if node in terminal_nodes else NOWHERE
            for node in range(len(self.children))
        ]
        self.pops = [int(node in terminal_nodes) for node in range(len(self.children))]

        # Failure links point to shallower nodes in the continuation trie, so process it first, in BFS order.
        for root in (CONTINUATION, WORD_START):
            queue = deque([root])
            while queue:
                parent = queue.popleft()
                for byte, node in self.children[parent].items():
                    queue.append(node)
                    if node not in terminal_nodes:
                        self._link(parent, byte, node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a non-empty word, or ``UNKNOWN`` if it cannot be tokenized."""
        children = self.children
        failure = self.failure
        pops = self.pops
        node, num_pieces = WORD_START, 0
        for byte in word:
            while byte not in children[node]:
                num_pieces += pops[node]
                if (node := failure[node]) == NOWHERE:
                    return UNKNOWN
            node = children[node][byte]
        while node != CONTINUATION:
            num_pieces += pops[node]
            if (node := failure[node]) == NOWHERE:
                return UNKNOWN
        return num_pieces

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            node = self.children[node].setdefault(byte, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, parent: int, byte: int, node: int) -> None:
        fallback = self.failure[parent]
        pop_count = self.pops[parent]
        while fallback != NOWHERE and byte not in self.children[fallback]:
            fallback, pop_count = (
                self.failure[fallback],
                pop_count + self.pops[fallback],
            )
        if fallback != NOWHERE:
            self.failure[node], self.pops[node] = (
                self.children[fallback][byte],
                pop_count,
            )


def build_word_piece_automaton(
    pieces: Iterable[str], continuation_prefix: str = "##"
) -> WordPieceAutomaton:
    """Build an automaton from a vocabulary whose continuation pieces start with ``continuation_prefix``."""
    pieces = list(pieces)
    return WordPieceAutomaton(
        (
            piece.encode()
            for piece in pieces
            if not piece.startswith(continuation_prefix)
        ),
        (
            piece.removeprefix(continuation_prefix).encode()
            for piece in pieces
            if piece.startswith(continuation_prefix)
        ),
    )


def load_sentencepiece_automaton(path: str | Path) -> WordPieceAutomaton:
    """Build an automaton from a SentencePiece model, whose vocabulary marks word-initial pieces.

    Byte pieces are included, so no word is unknown if the model uses byte fallback. Counts come from
    greedy matching, so they approximate the model's own token counts but may differ from them.
    """
    model = SentencePieceProcessor(model_file=str(path))
    initial_pieces, continuation_pieces = [], []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            continuation_pieces.append(bytes([int(piece.strip("<>"), 16)]))
        elif piece.startswith("▁"):
            initial_pieces.append(piece[1:].encode())
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            continuation_pieces.append(piece.encode())
    return WordPieceAutomaton(initial_pieces, continuation_pieces)


def count_tokens(
    docs: DataFrame, automaton: WordPieceAutomaton, lower: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Text is split on ASCII whitespace, with no word length limit; ``lower`` lowercases A-Z first. A
    word that cannot be tokenized counts as one unknown token. Null or empty text yields zero counts.
    Rows are processed independently, so duplicates and null ids are preserved. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.of(texts, lower)
        piece_counts = np.fromiter(
            map(automaton.count, words.distinct.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return [
            words.counts,
            words.total(np.maximum(piece_counts, 1)),
            words.total(piece_counts == UNKNOWN),
        ]

    return map_texts(docs, count_batch, "n_words long, n_tokens long, n_unknown long")
