"""Test the hidden Markov model against brute-force path enumeration, and corpus scores against reference counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cohortline.llm.language_model import N_CLASSES, fit_language_model
from cohortline.llm.markov import MarkovModel
from cohortline.llm.queries import language_model_scores
from cohortline.llm.ragged import sizes_to_offsets
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
    words_of,
)

RNG = np.random.default_rng(0)
TOY_MODEL = MarkovModel.from_counts(RNG.exponential(5, size=(1 + 3 + 4, 3)))
SEQUENCES = [[0, 3, 1], [2], [], [1, 1, 0, 2, 3], [3, 0, 0]]
COUNT_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def flatten_sequences(sequences):
    return np.array(
        [symbol for sequence in sequences for symbol in sequence]
    ), sizes_to_offsets(list(map(len, sequences)))


def enumerate_state_paths(sequence):
    """Yield every hidden state path and its joint probability with the observed sequence."""
    for path in product(range(3), repeat=len(sequence)):
        step_probs = [TOY_MODEL.start[state] for state in path[:1]] + [
            TOY_MODEL.transition[step] for step in pairwise(path)
        ]
        yield path, math.prod(step_probs) * math.prod(
            TOY_MODEL.emission[pair] for pair in zip(sequence, path)
        )


def reference_counts(rows, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*words_of(text), None]]
        base_score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, base_score


def make_bilingual_rows(ids):
    return [
        (i, generate_text(80, i, "ka lo mi ren" if i % 2 else "zu bex ny ow"))
        for i in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, make_bilingual_rows(range(80)))
    return fit_language_model(docs, n_states=6, own_symbols=30, listed_words=60)


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    assert list(
        TOY_MODEL.log_likelihoods(*flatten_sequences(SEQUENCES))
    ) == pytest.approx(expected, rel=1e-12)


def test_scaling_prevents_underflow_on_long_sequences():
    uniform_model = MarkovModel(
        TOY_MODEL.start, TOY_MODEL.transition, np.full((2, 3), 0.5)
    )
    assert uniform_model.log_likelihoods(*flatten_sequences([[0, 1] * 5000]))[
        0
    ] == pytest.approx(10_000 * math.log10(0.5))


def test_expected_counts_weight_paths_by_posterior():
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in filter(None, SEQUENCES):
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence))
        for path, prob in enumerate_state_paths(sequence):
            row_indices = [
                0,
                *[1 + state for state in path[:-1]],
                *[4 + symbol for symbol in sequence],
            ]
            np.add.at(expected, (row_indices, 2 * path), prob / likelihood)
    assert TOY_MODEL.expected_counts(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected, rel=1e-5
    )


def test_baum_welch_learns_cyclic_pattern():
    corpus = flatten_sequences([[0, 1, 2] * 20] * 30)
    model = TOY_MODEL
    log_likelihoods = []
    for _ in range(40):
        log_likelihoods.append(model.log_likelihoods(*corpus).sum())
        model = MarkovModel.from_counts(model.expected_counts(*corpus))
    assert (
        all(curr > prev - 1e-2 for prev, curr in pairwise(log_likelihoods))
        and log_likelihoods[-1] > log_likelihoods[0] / 20
    )


def test_counts_are_exact_for_edge_cases_and_out_of_lexicon_words(spark, model):
    rows = make_edge_case_rows(5000) + make_bilingual_rows([500])
    scores_df = model.score(make_documents_df(spark, rows))
    assert_rows_equal(
        scores_df.select(COUNT_COLUMNS),
        list(
            reference_counts(rows, [text for _, text in make_bilingual_rows(range(80))])
        ),
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_emissions_sum_to_one_per_state_over_known_and_unknown_words(model):
    word_counts = model.word_counts.toArrow()
    symbols, _ = model.lexicon.look_up(word_counts["word"].combine_chunks())
    prob_per_count = model.states.emission / model.lexicon.masses[:, None]
    assert (word_counts["n"].to_numpy() + 1) @ prob_per_count[symbols] + prob_per_count[
        :N_CLASSES
    ].sum(axis=0) == pytest.approx(1)


def test_score_equals_log_likelihood_of_tokens(spark, model):
    text = generate_text(30, 7, "ka lo mi ren") + " unheard"
    counts = dict(model.word_counts.collect())
    tokens = [*map(str.encode, words_of(text)), b" "]
    forward_probs = model.states.start
    for token, symbol in zip(tokens, model.lexicon.look_up(pa.array(tokens))[0]):
        emission_probs = (
            model.states.emission[symbol]
            * (counts.get(token, 0) + 1)
            / model.lexicon.masses[symbol]
        )
        forward_probs = (forward_probs * emission_probs) @ model.states.transition
    assert model.score(
        make_documents_df(spark, [(1, text)])
    ).first().score == pytest.approx(math.log10(forward_probs.sum()))


def test_concatenated_languages_score_higher_than_interleaved(spark, model):
    first, second = (text.split() for _, text in make_bilingual_rows([500, 501]))
    texts = [
        " ".join(first + second),
        " ".join(word for pair in zip(first, second) for word in pair),
    ]
    concatenated, interleaved = (
        model.score(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        concatenated.base_score == pytest.approx(interleaved.base_score)
        and concatenated.score > interleaved.score + 50
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows(5000)], ids=["empty", "odd"])
def test_training_handles_empty_and_edge_case_input(spark, rows):
    model = fit_language_model(
        make_documents_df(spark, rows), n_states=2, n_iterations=1
    )
    expected = reference_counts(make_edge_case_rows(50), [text for _, text in rows])
    assert_rows_equal(
        model.score(make_documents_df(spark, make_edge_case_rows(50)))
        .where("score < 0")
        .select(COUNT_COLUMNS),
        list(expected),
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    texts = read_document_texts(medium_dir)
    training_texts = {
        i: text for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2
    }
    scores_df = language_model_scores(spark, medium_dir)
    assert_rows_equal(
        scores_df.select(COUNT_COLUMNS),
        list(reference_counts(texts.items(), training_texts.values())),
    )
    held_out = scores_df.where("held_out").toPandas()
    assert set(held_out.doc_id) == texts.keys() - training_texts.keys()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2
