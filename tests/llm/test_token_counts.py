from collections import Counter
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from slot_planner.llm import queries
from slot_planner.llm.token_counts import (
    UNKNOWN,
    WordPieceAutomaton,
    count_tokens,
    build_word_piece_automaton,
)
from tests.helpers import row_multiset
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, lower_ascii, split_words

LONGEST_PIECE = 64


def count_greedy_pieces(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        pieces, min_length = (continuation_pieces, 1) if count else (initial_pieces, 0)
        ends = range(min_length, min(len(word), LONGEST_PIECE) + 1)
        match_length = max((end for end in ends if word[:end] in pieces), default=None)
        if match_length is None:
            return UNKNOWN
        word, count = word[match_length:], count + 1
    return count


def reference_token_counts(rows, initial_pieces, continuation_pieces):
    count_pieces = cache(
        lambda word: count_greedy_pieces(
            word.encode(), initial_pieces, continuation_pieces
        )
    )
    doc_counts = (
        (doc_id, list(map(count_pieces, split_words(text)))) for doc_id, text in rows
    )
    return Counter(
        (
            doc_id,
            len(counts),
            sum(counts) + counts.count(UNKNOWN),
            counts.count(UNKNOWN),
        )
        for doc_id, counts in doc_counts
    )


PIECES = st.sets(st.text("abc", max_size=5).map(str.encode), max_size=25)


@settings(max_examples=500, deadline=None)
@given(
    PIECES,
    PIECES,
    st.lists(st.text("abc", min_size=1, max_size=14).map(str.encode), max_size=10),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    for pieces in (
        (initial_pieces, continuation_pieces),
        (initial_pieces | {b"a"}, continuation_pieces | {b"a", b"b", b"c"}),
    ):
        assert list(map(WordPieceAutomaton(*pieces).count, words)) == [
            count_greedy_pieces(word, *pieces) for word in words
        ]


def test_query_matches_greedy_reference(spark, sample_dir, sample_texts, tokenizer_dir):
    model = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.WORD_PIECE_FILE)
    )
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(3 + 256, model.get_piece_size())
    ]
    initial_pieces = {piece[1:].encode() for piece in pieces if piece[0] == "▁"}
    continuation_pieces = {piece.encode() for piece in pieces if piece[0] != "▁"} | {
        bytes([byte]) for byte in range(256)
    }
    assert row_multiset(
        queries.word_piece_counts(spark, sample_dir)
    ) == reference_token_counts(sample_texts, initial_pieces, continuation_pieces)


def test_edge_cases_and_empty_input(odd_docs, no_docs):
    automaton = build_word_piece_automaton(
        ["o", "w", "z", "é", "##ne", "##cole", "##z", "##zzz", "##1", "##2", "##12"]
    )
    initial_pieces = {b"o", b"w", b"z", "é".encode()}
    continuation_pieces = {b"ne", b"cole", b"z", b"zzz", b"1", b"2", b"12"}
    lowercased_rows = [
        (doc_id, lower_ascii(text)) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert row_multiset(
        count_tokens(odd_docs, automaton, lower=True)
    ) == reference_token_counts(lowercased_rows, initial_pieces, continuation_pieces)
    assert count_tokens(no_docs, automaton).isEmpty()
