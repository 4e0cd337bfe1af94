"""Tests for the quality classifier: solver, features, training labels and held-out performance."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.llm import quality
from cohortline.llm.queries import quality_scores
from cohortline.operators.frames import create_local_frame
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_text
from tests.samples import pairwise_auc

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic fragments, including invalid UTF-8, that combine into long words, repeats and every kind of whitespace.
BYTE_FRAGMENTS = [
    b"a",
    b"a ",
    b"B ",
    b"7",
    b"12345678",
    b"\x00",
    b"\xc3\xa9",
    b"\x80",
    b" ",
    b"\t\n",
    b"\x0b\x0c\r",
    b"\x1c",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40).map(b"".join), max_size=5
)


def corrupt_text(text, kind):
    """Return a low-quality variant of the text: punctuated uppercase, markup or repeated words."""
    words = text.split()
    variants = (
        [word.upper() + "!?" for word in words],
        [f"<{word}/>" for word in words],
        words[:2] * len(words),
    )
    return " ".join(variants[kind % 3])


def make_labelled_rows(ids):
    """Build (id, text, label) rows, with corrupted text and label 0 for IDs divisible by four."""
    return [
        (
            i,
            (
                generate_text(40 + i % 90, i)
                if i % 4
                else corrupt_text(generate_text(60, i), i)
            ),
            int(i % 4 > 0),
        )
        for i in ids
    ]


def fit(spark, rows, extra_labels=(), **options):
    labels_df = create_local_frame(
        spark, [*[(i, label) for i, _, label in rows], *extra_labels], LABEL_SCHEMA
    )
    return quality.fit_classifier(
        make_documents_df(spark, [row[:2] for row in rows] + make_edge_case_rows()),
        labels_df,
        **options,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit(spark, make_labelled_rows(range(100, 220)))


def test_log_count_ratios_favour_class_containing_ngram():
    ratios = quality.compute_log_count_ratios(
        [np.array([0, 2]), np.array([1, 2])], np.array([1, -1])
    )
    assert (
        ratios[0] == pytest.approx(-ratios[1])
        and ratios[0] > 0
        and ratios[2] == ratios[3] == 0
    )


def test_coordinate_descent_converges_to_hinge_loss_optimum(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-6)
    monkeypatch.setattr(quality, "MAX_EPOCHS", 100_000)
    rng = np.random.default_rng(0)
    feature_mask = rng.random((40, 8)) < 0.5
    signs = np.where(
        feature_mask[:, :3].sum(axis=1) + rng.normal(0, 0.6, 40) > 1.5, 1.0, -1.0
    )
    model = quality.SupportVectorModel.fit(
        [np.flatnonzero(row) for row in feature_mask], signs, cost=0.5, seed=0
    )

    scaled = feature_mask * model.ratios[:8]
    design_matrix = np.column_stack(
        [
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1e-300),
            np.ones(40),
        ]
    )
    signed_matrix = design_matrix * signs[:, None]
    duals = np.zeros(40)
    for _ in range(60_000):
        duals = (duals + 0.02 * (1 - signed_matrix @ (signed_matrix.T @ duals))).clip(
            0, 0.5
        )
    assert [*model.weights[:8], model.bias] == pytest.approx(
        signed_matrix.T @ duals, abs=1e-3
    )


def test_keep_accepted_filters_unseen_documents_and_preserves_columns(
    spark, classifier
):
    rows = make_labelled_rows(range(500, 560))
    documents_df = make_documents_df(spark, [row[:2] for row in rows])
    accepted_df = classifier.keep_accepted(documents_df)
    assert accepted_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in accepted_df.collect()) == [
        i for i, _, label in rows if label
    ]


def test_classify_returns_probability_for_every_edge_case_row(spark, classifier):
    scores = classifier.classify(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    assert [row.doc_id for row in scores] == [i for i, _ in make_edge_case_rows()]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert (
        scores[0].score == scores[1].score == scores[2].score
        and scores[12].predicted == 1
    )


def test_feature_extraction_does_not_truncate_long_text():
    text = generate_text(200_000, seed=0).encode()
    extended_features, base_features = quality.extract_ngram_features(
        [text + b" SOMETHING NEW!?", text]
    )
    assert len(extended_features) > len(base_features)


@given(BATCHES)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = quality.hash_words(texts)
    words = [word for text in texts for word in text.split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    words = [b"a" * pos + b"b" + b"a" * (99 - pos) for pos in range(100)]
    assert len(set(quality.hash_words(words)[0])) == len(words)


@given(BATCHES)
@settings(deadline=None)
def test_ngrams_do_not_cross_text_boundaries_in_batch(texts):
    unbatched_features = [
        next(quality.extract_ngram_features([text])).tolist() for text in texts
    ]
    assert [
        features.tolist() for features in quality.extract_ngram_features(texts)
    ] == unbatched_features
    assert all(features == sorted(set(features)) for features in unbatched_features)


def test_fit_ignores_invalid_and_duplicate_labels(spark, classifier):
    ignored_labels = [(None, 0), (1, None), (2, 7), (3, 0), (3, 1), (9999, 0), (101, 1)]
    refitted = fit(spark, make_labelled_rows(range(219, 99, -1)), ignored_labels)
    assert (
        np.array_equal(refitted.model.weights, classifier.model.weights)
        and refitted.slope == classifier.slope
    )


@pytest.mark.parametrize("bound", [{"max_fit_rows": 5}, {"max_fit_ngrams": 11}])
def test_fit_respects_row_and_ngram_limits(spark, bound):
    rows = [(i, f"word{i}", 1) for i in range(100, 130)]
    n_word_features, n_shape_features = 5, 1
    assert (
        np.count_nonzero(fit(spark, rows, **bound).model.ratios)
        == n_word_features + n_shape_features
    )


def test_fit_handles_single_class_and_empty_labels(spark):
    documents_df = make_documents_df(spark, [(1, "any text")])
    empty_df = make_documents_df(spark, [])
    assert (
        fit(spark, [(i, generate_text(9, i), 0) for i in range(100, 120)])
        .classify(documents_df)
        .first()
        .score
        < 0.3
    )
    untrained = quality.fit_classifier(
        empty_df, create_local_frame(spark, [], LABEL_SCHEMA)
    )
    assert (
        untrained.classify(documents_df).first().score == 0.5
        and untrained.classify(empty_df).collect() == []
    )


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_pdf = pd.read_parquet(f"{medium_dir}/labels.parquet")
    scores_pdf = quality_scores(spark, medium_dir).toPandas()
    held_out_pdf = (
        scores_pdf[scores_pdf.held_out]
        .merge(labels_pdf)
        .rename(columns={"score": "proba", "quality": "target"})
    )
    assert (
        pairwise_auc(held_out_pdf) > 0.98
        and (held_out_pdf.predicted == held_out_pdf.target).mean() > 0.95
    )

    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_pdf.doc_id), "quality"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert quality_scores(spark, str(tmp_path)).toPandas().equals(scores_pdf)
