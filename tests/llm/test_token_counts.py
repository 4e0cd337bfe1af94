"""Tests that token counts computed without materialising tokens match two reference unigram tokenizers."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import models

from cohortline.llm.queries import (
    PIECE_MODEL,
    resolve_tokenizer_path,
    unigram_token_counts,
)
from cohortline.llm.ragged import FragmentCache
from cohortline.llm.token_counts import PieceVocabulary, UnigramCounter, count_tokens
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
)


@pytest.fixture(scope="module")
def plain_count():
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    scores = [
        (processor.id_to_piece(i), processor.get_score(i))
        for i in range(len(processor))
    ]
    unigram = models.Unigram(scores, unk_id=0, byte_fallback=True)
    return lambda text: len(unigram.tokenize(processor.normalize(text or "")))


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.integers(-3, -1).map(float),
        min_size=1,
    ),
    st.text("ab▁é漢", max_size=14),
    st.booleans(),
)
def test_counts_match_tokenizer_on_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    expected = len(
        models.Unigram(
            [("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback
        ).tokenize(text)
    )
    counter = UnigramCounter(scores, byte_fallback)
    fragment_cache = FragmentCache(
        counter.cuts, lambda texts: [struct.pack("<i", counter.count(t)) for t in texts]
    )
    assert counter.count(text) == fragment_cache(pa.array([text]))[0].sum() == expected


def test_counts_match_sentencepiece_in_unigram_mode():
    # Appending these bytes to the serialised model sets the model type in its trainer spec to unigram.
    unigram_proto = (
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes() + b"\x12\x02\x18\x01"
    )
    texts = [generate_text(12, seed).replace("\n", "") for seed in range(200)] + [
        "names like <s> or <unk> are text"
    ]
    counts = PieceVocabulary(resolve_tokenizer_path(PIECE_MODEL)).count_batch(
        pa.array(texts, pa.binary())
    )
    assert counts.to_pylist() == list(
        map(len, SentencePieceProcessor(model_proto=unigram_proto).encode(texts))
    )


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark, plain_count):
    rows = [(i, text) for i, text in make_edge_case_rows() if "<s>" not in (text or "")]
    counts_df = count_tokens(
        make_documents_df(spark, rows), resolve_tokenizer_path(PIECE_MODEL)
    )
    assert_rows_equal(counts_df, [(i, plain_count(text)) for i, text in rows])
    assert (
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(PIECE_MODEL)
        ).collect()
        == []
    )


def test_token_counts_match_reference_on_stored_corpus(spark, plain_count, small_dir):
    expected = [
        (doc_id, plain_count(text))
        for doc_id, text in read_document_texts(small_dir).items()
    ]
    assert_rows_equal(unigram_token_counts(spark, small_dir), expected)
