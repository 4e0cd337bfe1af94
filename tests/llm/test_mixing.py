"""Tests for source mixing: exact word targets, uniform upsampling and determinism."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortline.llm.mixing import mix_sources, permute_index, weights_by_name
from cohortline.llm.queries import build_cyclic_mix, source_mix
from tests.comparison import assert_rows_equal
from tests.llm.samples import make_documents_df, make_edge_case_rows, words_of

WEIGHTS = {"web": 1, "books": 2, None: 3, "tiny": 3, "mute": 1}


def reference_targets(sizes, weights, max_passes=3):
    """Compute per-source word targets, capping at max_passes and redistributing the excess until all are within the cap."""
    capped = {}
    while True:
        uncapped_weight = sum(
            weights.get(name, 0) for name in sizes if name not in capped
        )
        words_per_weight = (
            sum(sizes.values()) - sum(capped.values())
        ) / uncapped_weight
        targets = {
            name: words_per_weight * weights.get(name, 0) for name in sizes
        } | capped
        if not (
            newly_capped := {
                name: max_passes * size
                for name, size in sizes.items()
                if targets[name] > max_passes * size
            }
        ):
            return targets
        capped |= newly_capped


def make_numbered_rows():
    """Build documents with skewed source sizes, where each word encodes its document ID and position."""
    sources = ["web"] * 60 + ["books"] * 12 + [None] * 9 + ["tiny", "unweighted"]
    rows = [
        (i, " ".join(f"{i}:{pos}" for pos in range(5 + i * 7 % 90)), name)
        for i, name in enumerate(sources)
    ]
    return [*rows, (200, None, "mute"), (201, " ", "web")]


@pytest.fixture(scope="module")
def mix(spark):
    documents_df = make_documents_df(spark, make_numbered_rows(), ", source string")
    return mix_sources(
        documents_df, weights_by_name(WEIGHTS), block_words=16, shard_blocks=20
    )


@pytest.fixture(scope="module")
def taken(mix):
    return mix.taken_words().toPandas().set_index("doc_id").sort_index()


def test_permute_index_yields_valid_uncorrelated_permutations(spark):
    sizes_df = spark.sql(
        "VALUES (1, 1), (1, 7), (1, 1000), (2, 1000) AS sizes(key, size)"
    )
    indices_df = sizes_df.selectExpr("*", "explode(sequence(0, size - 1)) AS at")
    permuted_pdf = indices_df.withColumn(
        "to", permute_index(F.col("at"), F.col("size"), F.col("key"))
    ).toPandas()
    permutations = [
        list(group.sort_values("at").to)
        for _, group in permuted_pdf.groupby(["size", "key"])
    ]
    assert all(
        sorted(permutation) == list(range(len(permutation)))
        for permutation in permutations
    )
    assert np.abs(np.corrcoef([range(1000), *permutations[2:]]) - np.eye(3)).max() < 0.1


def test_sources_meet_targets_and_documents_are_sampled_evenly(taken):
    sources = pd.Series({i: name or "" for i, _, name in make_numbered_rows()})
    sizes = taken["size"].groupby(sources).sum().to_dict()
    targets = reference_targets(
        sizes, {name or "": weight for name, weight in WEIGHTS.items()}
    )
    assert (
        targets[""] == 3 * sizes[""]
        and sizes["books"] < targets["books"] < 3 * sizes["books"]
    )
    assert list(taken.source_size) == list(sources.map(sizes))
    assert list(taken.target) == pytest.approx(list(sources.map(targets)))
    assert taken.taken.groupby(sources).sum().to_dict() == {
        name: round(n_words) for name, n_words in targets.items()
    }
    passes = (taken.target / taken.source_size).fillna(0)
    assert taken.taken.between(
        np.floor(passes) * taken["size"], np.ceil(passes) * taken["size"]
    ).all()


def test_blocks_are_packed_contiguously_and_match_sampled_word_counts(mix, taken):
    blocks_pdf = mix.blocks().toPandas()
    assert sorted(20 * blocks_pdf.shard + blocks_pdf.position) == list(
        range(len(blocks_pdf))
    )
    block_sizes = blocks_pdf.text.str.split().map(len)
    assert block_sizes.max() == 16 and (block_sizes < 16).sum() <= 3 * len(WEIGHTS)
    words_per_doc = Counter(
        int(word.split(":")[0]) for text in blocks_pdf.text for word in text.split()
    )
    assert words_per_doc == taken.taken[taken.taken > 0].to_dict()
    assert blocks_pdf[blocks_pdf.source == "web"].groupby("shard").size().nunique() > 2


def test_mixed_documents_and_blocks_contain_same_words(mix):
    mixed_df = mix.mixed_documents()
    doc_word_counts, block_word_counts = (
        Counter(" ".join(df.toPandas().text).split()) for df in (mixed_df, mix.blocks())
    )
    assert (
        mixed_df.columns == mix.documents.columns
        and doc_word_counts == block_word_counts
        and max(doc_word_counts.values()) == 3
    )


def test_slots_are_not_broadcast(mix, capsys):
    mix.pieces().explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_shard_counts_have_multinomial_mean_and_variance(spark):
    documents_df = make_documents_df(
        spark, [(1, "a " * 6000, "x"), (2, "b " * 6000, "y")], ", source string"
    )
    counts_df = mix_sources(
        documents_df, weights_by_name({"x": 1, "y": 3}), block_words=1, shard_blocks=40
    ).shard_counts()
    slot_counts = counts_df.where("source = 'y'").toPandas().n_slots
    assert slot_counts.mean() == 30 and slot_counts.var() == pytest.approx(
        40 * 0.25 * 0.75, rel=0.25
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    documents_df = make_documents_df(
        session, make_numbered_rows()[::-1], ", source string"
    ).repartition(5)
    same_seed_mix, other_seed_mix = (
        mix_sources(documents_df, weights_by_name(WEIGHTS), block_words=16, seed=seed)
        for seed in (0, 1)
    )
    baseline_rows = mix.taken_words().collect()
    assert_rows_equal(same_seed_mix.taken_words(), baseline_rows)
    assert sorted(other_seed_mix.taken_words().collect()) != sorted(baseline_rows)


def test_single_source_edge_case_rows_are_sampled_once(spark):
    mix = build_cyclic_mix(
        make_documents_df(
            spark, [(*row, None) for row in make_edge_case_rows()], ", source string"
        )
    )
    sizes = [(i, len(words_of(text))) for i, text in make_edge_case_rows()]
    assert_rows_equal(
        mix.taken_words().select("doc_id", "size", "taken"),
        [(i, size, size) for i, size in sizes],
    )
    assert_rows_equal(
        mix.mixed_documents().select("doc_id", "text"),
        [row for row in make_edge_case_rows() if words_of(row[1])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_empty_input_or_null_text_samples_no_words(spark, rows):
    mix = build_cyclic_mix(make_documents_df(spark, rows, ", source string"))
    assert_rows_equal(mix.taken_words(), [(1, 0, 0, 0.0, 0)] * len(rows))


def test_source_mix_meets_targets_on_stored_corpus_without_python_udfs(
    spark, small_dir, capsys
):
    mixed_df = source_mix(spark, small_dir)
    documents_pdf = pd.read_parquet(f"{small_dir}/documents.parquet")
    mixed_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    sizes = (
        documents_pdf.text.map(words_of)
        .map(len)
        .groupby(documents_pdf.source)
        .sum()
        .to_dict()
    )
    targets = reference_targets(
        sizes, {name: i % 3 + 1 for i, name in enumerate(sorted(sizes))}
    )
    joined_pdf = mixed_df.toPandas().merge(documents_pdf, validate="1:1")
    assert joined_pdf.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=0.5
    )
    assert (
        len(joined_pdf) == len(documents_pdf)
        and (joined_pdf.taken <= 3 * joined_pdf["size"]).all()
    )
