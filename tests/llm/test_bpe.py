import base64
import struct
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from slot_planner.llm import queries
from slot_planner.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode, encode
from tests.helpers import row_multiset, table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return BytePairCodec.from_rank_file(tokenizer_dir / queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = (tokenizer_dir / queries.BYTE_BPE_FILE).read_bytes().splitlines()
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_query_matches_tiktoken(spark, sample_dir, sample_texts, expected_ids):
    def make_expected_row(doc_id, text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert row_multiset(queries.bpe_round_trip(spark, sample_dir)) == Counter(
        make_expected_row(*row) for row in sample_texts
    )


def test_edge_cases_match_tiktoken_and_round_trip(odd_docs, codec, expected_ids):
    encoded_df = encode(odd_docs, codec)
    expected = Counter(
        (doc_id, *expected_ids(text or "")) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter((row.doc_id, *row.token_ids) for row in encoded_df.collect())
        == expected
    )
    assert row_multiset(decode(encoded_df, codec)) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_splitting_matches_tiktoken_for_every_character(codec, expected_ids):
    characters = regex.findall(
        r"[^\p{Cn}\p{Cs}]|\uffff", "".join(map(chr, range(0xF0000)))
    )
    texts = [f"{character}'s  {character}1" for character in characters]
    ids = codec.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, actual_ids in zip(texts, ids)
        if actual_ids != expected_ids(text)
    ] == []


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(
        st.tuples(st.text("abc ", max_size=40), st.integers(1, 40)),
        min_size=1,
        max_size=5,
    ),
)
def test_merges_leftmost_lowest_rank_pair_first_for_any_vocabulary(
    tokens, text_repeats
):
    ranks = SINGLE_BYTES | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    texts = [text * repeats for text, repeats in text_repeats]
    assert BytePairCodec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_unknown_ids_decode_to_null_and_invalid_utf8_is_replaced(spark, codec, no_docs):
    token_ids_df = table(
        spark,
        [(1, None), (2, [10**6]), (3, [0, None]), (4, [-1])],
        "doc_id long, token_ids array<int>",
    )
    assert dict(decode(token_ids_df, codec).collect()) == {
        1: b"",
        2: None,
        3: None,
        4: None,
    }
    # Synthetic text with deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert (
        decode(encode(invalid_utf8_df, codec), codec).first().decoded
        == "a\ufffd".encode()
    )
    assert decode(encode(no_docs, codec), codec).isEmpty()
