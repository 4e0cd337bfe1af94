"""Integration tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import re

import pandas as pd
import pytest

import corpus_pipeline
from cohortline.llm.byte_bpe import ByteBpe, decode_ids
from cohortline.llm.queries import BYTE_RANKS, resolve_tokenizer_path
from cohortline.llm.rows import row_key, join_source_rows
from cohortline.runtime import materialize
from cohortline.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.llm.samples import make_documents_df, make_edge_case_rows, words_of


def run_pre_encoding_stages(spark, docs, data_dir):
    """Run the first three stages and return the input followed by each stage's output."""
    results = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results)
    return results


def n_words(docs):
    return sum(len(words_of(text)) for text in docs.text)


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, small_dir):
    results = run_pre_encoding_stages(
        spark, read_table(spark, small_dir, "documents"), small_dir
    )
    _, filtered, deduped, mixed = (result.toPandas() for result in results)
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    retention_rate = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert retention_rate[1] == 1 and retention_rate[0] < 0.2
    assert (
        not filtered.text.is_unique
        and deduped.text.is_unique
        and len(deduped) > 0.8 * len(filtered)
    )
    assert set(mixed.doc_id) < set(deduped.doc_id) < set(filtered.doc_id)
    assert mixed.doc_id.value_counts().max() == 3 and n_words(mixed) == pytest.approx(
        n_words(deduped), abs=10
    )
    assert list(mixed.n_chars) == list(mixed.text.str.len())

    decoded_df = decode_ids(
        corpus_pipeline.run(spark, small_dir),
        ByteBpe.from_file(resolve_tokenizer_path(BYTE_RANKS)),
    )
    assert_rows_equal(
        decoded_df.select("doc_id", "text"), list(zip(mixed.doc_id, mixed.text))
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_all_stages_handle_empty_and_edge_case_input(spark, tmp_path, rows):
    pd.DataFrame({"doc_id": [1, 3, 4], "quality": [1, 1, None]}).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs = make_documents_df(
        spark, [(*row, None, None) for row in rows], ", source string, n_chars long"
    )
    encoded_df = corpus_pipeline.encode_to_ids(
        spark, run_pre_encoding_stages(spark, docs, str(tmp_path))[-1], str(tmp_path)
    )
    assert_rows_equal(
        encoded_df.select("doc_id"), [(i,) for i, text in set(rows) if words_of(text)]
    )


def test_join_source_rows_shuffles_each_side_once(spark, small_dir, capsys):
    docs = read_table(spark, small_dir, "documents")
    keys_df = materialize(docs.select(row_key(docs, "doc_id").alias("row_key")))
    join_source_rows(keys_df.hint("merge"), docs, "doc_id").explain()
    assert capsys.readouterr().out.count("Exchange") == len([docs, keys_df])


def test_mixing_stage_uses_no_python_udfs(spark, small_dir, capsys):
    corpus_pipeline.mix_to_weights(
        spark, read_table(spark, small_dir, "documents"), small_dir
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
