"""Tests for pre-tokenization against the reference regex and BPE encoding against tiktoken."""

import hashlib
import sys
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quickhook.llm import bpe, queries
from quickhook.llm.pieces import code_point_kinds, pretokenize
from quickhook.llm.texts import TextBatch
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_documents_df

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text("'strevmldS  \n\t\xa0 1²é字.😀", max_size=14)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_pretokenize_matches_regex(texts):
    pieces, bounds = pretokenize(TextBatch.of(pa.array(texts)), code_point_kinds())
    decoded = [piece.decode() for piece in pieces.to_list()]
    assert [decoded[start:end] for start, end in pairwise(bounds)] == [
        regex.findall(PRETOKENIZER_PATTERN, text) for text in texts
    ]


def test_ids_offsets_and_decoding_match_tiktoken(spark, ranks, library):
    chars = [
        chr(code_point)
        for code_point in range(1, sys.maxunicode, 97)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["I'll've 'said' it's  so\r\n\r\n ", "<|endoftext|>\x1c", "a".join(chars)]
    texts += ["ab" * 5000, " " * 999 + "x"]
    encoded_df = bpe.encode(create_documents_df(spark, list(enumerate(texts))), ranks)
    rows = (
        encoded_df.withColumn("decoded", bpe.decode("token_ids", ranks))
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.token_ids == library.encode_ordinary(text)
        assert (
            row.offsets
            == [0, *accumulate(map(len, library.decode_tokens_bytes(row.token_ids)))][
                :-1
            ]
        )
        assert row.decoded == text.encode()


def test_edge_case_rows_round_trip(spark, odd, nothing, library, tmp_path):
    def compute_digests(text):
        token_ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.token_digests(spark, str(tmp_path))) == to_multiset(
        expected
    )
    assert queries.verified_tokens(nothing).collect() == []


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark, ranks):
    token_ids_df = spark.sql(
        "SELECT CAST(NULL AS ARRAY<INT>) AS missing, array(1, 999999) AS unknown"
    )
    assert token_ids_df.select(bpe.decode("missing", ranks)).first()[0] == b""
    with pytest.raises(Exception, match="999999"):
        token_ids_df.select(bpe.decode("unknown", ranks)).collect()


def test_ranks_must_cover_every_byte(odd):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(odd, {b"a": 0})
