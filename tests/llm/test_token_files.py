"""Tests that token IDs round-trip losslessly through the range coder and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from cohortline.errors import UnusableInputError
from cohortline.llm import ragged
from cohortline.llm.queries import (
    WORD_TOKENIZER,
    range_coded_tokens,
    resolve_tokenizer_path,
)
from cohortline.llm.range_coder import decode_block, encode_block
from cohortline.llm.token_files import read_token_files, write_token_files
from cohortline.llm.tokenizing import BatchTokenizer
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
)

RNG = np.random.default_rng(0)


@pytest.fixture(scope="module")
def tokenizer():
    return BatchTokenizer(
        Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER)).to_str()
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.library.encode(text or "", add_special_tokens=False).ids


def bits_per_id(ids):
    return 8 * len(encode_block(ids, 50_000)) / len(ids)


@pytest.mark.parametrize("n_ids", [0, 1, 511, 513, 30_001])
@pytest.mark.parametrize("vocabulary_size", [1, 3, 49_408, 2**19])
def test_block_encoding_round_trips(n_ids, vocabulary_size):
    uniform_ids = RNG.integers(vocabulary_size, size=n_ids)
    skewed_ids = RNG.zipf(1.5, n_ids) % vocabulary_size
    ids = np.where(
        np.arange(n_ids) % 300 < 250, vocabulary_size - 1 - skewed_ids, uniform_ids
    )
    assert decode_block(encode_block(ids, vocabulary_size)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    first, second = RNG.integers(64, size=(2, 100_000))
    assert bits_per_id(first) < 6.5
    order1_ids = np.column_stack([first, 64 + first]).ravel()
    assert bits_per_id(order1_ids) < bits_per_id(RNG.permutation(order1_ids)) - 2.5
    order2_ids = np.column_stack(
        [first, 64 + second, 128 + (first + second) % 64]
    ).ravel()
    assert bits_per_id(order2_ids) < bits_per_id(RNG.permutation(order2_ids)) - 1.5


def test_decode_rejects_corrupted_blocks():
    block = encode_block(np.arange(40), 64)
    bit_flipped = [
        block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :]
        for pos in range(len(block))
    ]
    corrupted_with_valid_crc = bit_flipped[21][:-4] + zlib.crc32(
        bit_flipped[21][:-4]
    ).to_bytes(4, "little")
    for corrupted_block in [*bit_flipped, block[:-1], b"", corrupted_with_valid_crc]:
        with pytest.raises(UnusableInputError):
            decode_block(corrupted_block)


def test_encode_rejects_out_of_vocabulary_ids():
    with pytest.raises(UnusableInputError):
        encode_block(np.array([0, 5]), 5)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t.,!('\"s7a\0Zé́  \u0085漢<|>", max_size=20), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert ragged.to_lists(ids, offsets).to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(ragged, "CACHED_FRAGMENTS", 20)
    small_cache_tokenizer = BatchTokenizer(tokenizer.definition)
    for seed in range(3):
        assert small_cache_tokenizer.encode(pa.array([generate_text(200, seed)]))[
            0
        ].tolist() == reference_token_ids(tokenizer, generate_text(200, seed))


def test_cache_distinguishes_fragments_with_shared_prefix_and_recomputes_only_oversized_entries():
    cache_misses = []

    def encode_code_points(fragments):
        cache_misses.extend(fragments)
        return [fragment.lstrip("a").encode("utf-32-le") for fragment in fragments]

    cacheable = ["a", "a\0", "a\0\0", "b" * 9, "a" * 22 + "b"]
    oversized = ["b" * 10, "a" * 23 + "b", "a" * 23 + "c", "a" * 256 + "b"]
    cache = ragged.FragmentCache(lambda content: [], encode_code_points)
    texts = cacheable + oversized
    for _ in range(2):
        actual = ragged.to_lists(*cache(pa.array(texts))).to_pylist()
        assert actual == [list(map(ord, text.lstrip("a"))) for text in texts]
    assert cache_misses == texts + oversized


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.characters(max_codepoint=0x17F, categories=["L"]) | st.sampled_from(" \n\t"),
        max_size=60,
    )
)
def test_latin_word_encoding_matches_full_text_encoding(tokenizer, text):
    assert tokenizer.encode(pa.array([text]))[0].tolist() == reference_token_ids(
        tokenizer, text
    )


@pytest.mark.parametrize("added", ["ndth", "new york", "e.g."])
def test_added_tokens_match_within_and_across_words(tokenizer, added):
    extended_tokenizer = Tokenizer.from_str(tokenizer.definition)
    text = "andthe new york times, e.g. today"
    extended_tokenizer.add_tokens([added])
    ids = (
        BatchTokenizer(extended_tokenizer.to_str()).encode(pa.array([text]))[0].tolist()
    )
    assert (
        ids == extended_tokenizer.encode(text).ids
        and extended_tokenizer.token_to_id(added) in ids
    )


def test_tokenizer_with_cross_word_merges_encodes_full_text():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])
    )
    assert BatchTokenizer(cross_word_tokenizer.to_str()).encode(pa.array(["eee e"]))[
        0
    ].tolist() == [0, 0, 2, 0]


def test_edge_case_rows_round_trip_in_order_across_blocks_and_shards(
    spark, tokenizer, tmp_path
):
    session = spark.newSession()
    path = f"{tmp_path}/tokens"
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    write_token_files(
        make_documents_df(session, make_edge_case_rows()),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        block_tokens=20,
    )
    rows = sorted(read_token_files(session, path).collect(), key=lambda row: row.start)

    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = [
        (i, reference_token_ids(tokenizer, text) + [1])
        for i, text in make_edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(i for i, _ in make_edge_case_rows() if i is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    shards = pq.read_table(path)["shard"].to_pylist()
    assert len(shards) > len(set(shards)) == 3


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        f"{tmp_path}/tokens",
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []


def test_read_raises_on_corrupted_file(spark, tmp_path):
    block = encode_block(np.array([7, 1]), 8)[:-1] + b"?"
    row = {
        "shard": np.int32(0),
        "position": 0,
        "n_tokens": 2,
        "doc_ids": [5],
        "lengths": [2],
        "block": block,
    }
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "part.parquet")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_offsets_and_checksums_match_reference_on_stored_corpus(
    spark, tokenizer, small_dir
):
    expected, start = [], 0
    for doc_id, text in sorted(read_document_texts(small_dir).items()):
        ids = np.array(reference_token_ids(tokenizer, text) + [1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(range_coded_tokens(spark, small_dir), expected)
