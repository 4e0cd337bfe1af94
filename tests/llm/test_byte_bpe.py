"""Test byte-level BPE: ids match tiktoken, offsets match the tokenizers library, and decoding is lossless."""

import base64
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from cohortline.llm.queries import (
    BYTE_RANKS,
    byte_bpe_round_trip,
    resolve_tokenizer_path,
)
from cohortline.operators.frames import create_local_frame
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    read_document_texts,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(resolve_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def plain_ids():
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(BYTE_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\r.,!('\"sl7aZé́  \u0085\x1c漢😀", max_size=20),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference_tokenizers_and_round_trips(
    vocabulary, plain_ids, texts
):
    rows = vocabulary.encode_batch(
        pa.array(texts), with_offsets=True, round_trip=True
    ).to_pylist()
    for text, row in zip(texts, rows, strict=True):
        assert (row["ids"], row["decoded"]) == (plain_ids(text), text.encode())
        assert (
            list(zip(row["starts"], row["ends"]))
            == vocabulary.library.encode(text).offsets
        )


def test_rank_and_merge_files_produce_identical_encodings():
    texts = pa.array([text for text in EDGE_CASE_TEXTS if text and "<|" not in text])
    paths = resolve_tokenizer_path("byte_bpe_50k.tiktoken"), resolve_tokenizer_path(
        "byte_bpe_50k.json"
    )
    from_ranks, from_merges = (
        ByteBpe.from_file(path).encode_batch(texts, True, True) for path in paths
    )
    assert from_ranks == from_merges


def test_edge_case_rows_round_trip(spark, vocabulary, plain_ids):
    encoded_df = encode_texts(
        make_documents_df(spark, make_edge_case_rows()), vocabulary
    )
    assert_rows_equal(
        encoded_df.select("doc_id", "ids"),
        [(i, plain_ids(text or "")) for i, text in make_edge_case_rows()],
    )
    assert_rows_equal(
        decode_ids(encoded_df, vocabulary),
        [(i, (text or "").encode(), text or "") for i, text in make_edge_case_rows()],
    )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary, plain_ids
):
    character, replacement = "\U0010fffd", "�"
    ids = plain_ids(character)
    utf8_bytes = character.encode()
    rows = [(1, ids), (2, ids[:-1]), (3, ids[-1:]), (4, [None, -1, 10**9]), (5, None)]
    expected = [
        (1, utf8_bytes, character),
        (2, utf8_bytes[:-1], replacement),
        (3, utf8_bytes[-1:], replacement),
    ]
    expected += [(4, 3 * replacement.encode(), 3 * replacement), (5, b"", "")]
    assert_rows_equal(
        decode_ids(
            create_local_frame(spark, rows, "doc_id long, ids array<int>").coalesce(1),
            vocabulary,
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_ids(
            encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_corpus_digests_match_reference_tokenizer(spark, plain_ids, small_dir):
    def compute_digests(text):
        ids = plain_ids(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text), len(text))
        for doc_id, text in read_document_texts(small_dir).items()
    ]
    assert_rows_equal(byte_bpe_round_trip(spark, small_dir), expected)
