"""A naive Bayes SVM (NBSVM) text classifier (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count ratio
between the two classes, and a linear model with hinge loss is fitted to the scaled vectors by dual
coordinate descent (Hsieh et al., 2008). Platt scaling converts margins to probabilities.
"""

from __future__ import annotations

import string
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.ragged import from_binary, sizes_to_offsets
from cohortline.llm.workers import map_texts, chunk_by_size
from cohortline.runtime import intermediates, materialize

FEATURE_BITS = 20
THRESHOLD = 0.3
MAX_FIT_ROWS = 10_000
MAX_FIT_NGRAMS = 20_000_000
COST = 1.0
MAX_EPOCHS = 200
TOLERANCE = 0.1
CALIBRATION_FOLDS = 4

WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3)
REPEAT_ORDERS = (4, 6, 8)
REPEAT_LAGS = (1, 2, 3)

# Small enough for one batch's arrays to fit in the CPU cache.
_BYTES_PER_BATCH = 1 << 17
# Word shapes: lowercase letters map to "a", uppercase to "A" and digits to "0"; non-ASCII counts as lowercase.
_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0xC0, 0x100)),
    b"A" * 26 + b"0" * 10 + b"a" * 90,
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace, and return a flat array of whole-word hashes and each text's offset into it.

    Words are read in eight-byte chunks, so the whole batch takes only a few vectorised operations.
    """
    content = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    is_space = (content == ord(" ")) | (content >= ord("\t")) & (content <= ord("\r"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)

    def hash_chunks(positions: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[positions] & _LOW_BYTE_MASKS.take(n_left, mode="clip")
        ) * _HASH_MULTIPLIER + n_left.view(np.uint64)
        chunks = (chunks ^ chunks >> 32) * _HASH_MULTIPLIER
        return chunks ^ chunks >> 32

    hashes = hash_chunks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    n_read = 8 * (
        1
        + np.arange(len(word_indices))
        - np.repeat(sizes_to_offsets(n_extra_chunks)[:-1], n_extra_chunks)
    )
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + n_read, sizes[word_indices] - n_read),
    )
    return hashes, np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )


def _find_repeat_lags(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the smallest lag in ``REPEAT_LAGS`` at which each word repeats an earlier one in its text, or 0."""
    lags = np.zeros(len(words), np.uint64)
    for lag in reversed(REPEAT_LAGS):
        earlier = np.flatnonzero(words[lag:] == words[:-lag])
        lags[
            earlier[earlier + lag < offsets[np.searchsorted(offsets, earlier, "right")]]
            + lag
        ] = lag
    return lags


def extract_ngram_features(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield each text's distinct hashed n-grams over three token streams.

    Words capture the topic. Word shapes capture capitalisation, digits and markup, even for words
    not seen in training. Repeat lags capture short-range word repetition.
    """
    words, word_offsets = hash_words([text.lower() for text in texts])
    token_streams = (
        (words, word_offsets, WORD_ORDERS),
        (
            *hash_words(
                [text.translate(_SHAPES, _CONTINUATION_BYTES) for text in texts]
            ),
            SHAPE_ORDERS,
        ),
        (_find_repeat_lags(words, word_offsets), word_offsets, REPEAT_ORDERS),
    )
    feature_groups = []
    for stream_id, (tokens, offsets, orders) in enumerate(token_streams, 1):
        hashes = np.full(len(tokens) + 1, stream_id << 32, np.uint64)
        for order in range(1, max(orders) + 1):
            hashes = hashes[:-1]
            hashes += tokens[order - 1 :]
            hashes *= _HASH_MULTIPLIER
            if order in orders:
                ngrams, stops = (hashes >> (64 - FEATURE_BITS)).astype("<i4"), (
                    offsets[1:] - order + 1
                ).clip(min=0)
                feature_groups.append(
                    [
                        ngrams[start:stop]
                        for start, stop in zip(offsets.tolist(), stops.tolist())
                    ]
                )
    for ngrams in zip(*feature_groups):
        features = np.concatenate([np.full(1, -1, "<i4"), *ngrams])
        features.sort()
        yield features[1:].compress(features[1:] != features[:-1])


def _iter_features(texts: pa.Array) -> Iterator[np.ndarray]:
    for batch_slice in chunk_by_size(np.diff(from_binary(texts)[1]), _BYTES_PER_BATCH):
        yield from extract_ngram_features(texts[batch_slice].to_pylist())


def _pack_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [features.tobytes() for features in _iter_features(texts)], pa.binary()
    )


def compute_log_count_ratios(
    texts: Sequence[np.ndarray], signs: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each n-gram's smoothed relative frequency in positive versus negative texts.

    An n-gram that occurs in neither class gets 0.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for features, sign in zip(texts, signs):
        counts[int(sign > 0), features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 2 / totals.sum()
    return np.log(frequencies[1] / frequencies[0])


@dataclass(frozen=True)
class SupportVectorModel:
    """A linear SVM on binary features scaled by ``ratios``, L2-normalised so long and short texts weigh the same."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], signs: np.ndarray, cost: float, seed: int
    ) -> SupportVectorModel:
        """Minimise half the squared weight norm plus ``cost`` times the hinge loss, by dual coordinate descent.

        Epochs skip rows whose dual variable stays at a bound (shrinking). Training stops when a full
        pass finds no optimality violation of ``TOLERANCE`` or more.
        """
        ratios = compute_log_count_ratios(texts, signs)
        bias = 0.0
        # Store each weight premultiplied by its ratio, so that a margin is a plain sum.
        squared_ratios = ratios**2
        scaled_weights = np.zeros(len(ratios))
        norms = [np.sqrt(squared_ratios.take(features).sum()) for features in texts]
        duals = np.zeros(len(texts))
        rng = np.random.default_rng(seed)
        active_rows = all_rows = np.arange(len(texts))
        for _ in range(MAX_EPOCHS):
            updated_rows, violation = [], 0.0
            for row in rng.permutation(active_rows):
                features, sign, scale = texts[row], signs[row], 1 / (norms[row] or 1.0)
                gradient = (
                    sign * (scale * scaled_weights.take(features).sum() + bias) - 1
                )
                dual = min(
                    max(duals[row] - gradient / (2 if norms[row] else 1), 0.0), cost
                )
                if step := sign * (dual - duals[row]):
                    np.add.at(
                        scaled_weights,
                        features,
                        step * scale * squared_ratios.take(features),
                    )
                    duals[row], bias = dual, bias + step
                    updated_rows.append(row)
                    violation = max(violation, abs(gradient))
            if violation < TOLERANCE and len(active_rows) == len(all_rows):
                break
            active_rows = all_rows if violation < TOLERANCE else np.array(updated_rows)
        else:
            warnings.warn(
                f"the classifier has not converged after {MAX_EPOCHS} passes",
                stacklevel=2,
            )
        return cls(ratios, scaled_weights / np.where(ratios, ratios, 1), bias)

    @cached_property
    def _gains_and_squares(self) -> np.ndarray:
        """Each n-gram's scaled weight and squared ratio, packed as a complex number to need one memory access."""
        return self.weights * self.ratios + 1j * self.ratios**2

    def margin(self, features: np.ndarray) -> float:
        sums = self._gains_and_squares.take(features).sum()
        return sums.real / (np.sqrt(sums.imag) or 1.0) + self.bias


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_sigmoid(margins: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and offset by damped Newton steps. A weak prior keeps them finite on any data."""
    n_positive = np.sum(signs > 0)
    n_negative = np.sum(signs < 0)
    targets = np.where(
        signs > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([2.0, 0.0])
    reg_param = 0.01
    coefficients = prior
    for _ in range(100):
        probabilities = _sigmoid(design @ coefficients)
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + reg_param * np.eye(2)
        step = np.linalg.solve(
            hessian,
            design.T @ (probabilities - targets) + reg_param * (coefficients - prior),
        )
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return coefficients


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted, calibrated classifier, returned by :func:`fit_classifier`."""

    model: SupportVectorModel
    slope: float
    offset: float

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, cost: float, seed: int
    ) -> QualityClassifier:
        """Fit the SVM, and calibrate it on out-of-fold margins from stratified cross-validation."""
        signs = 2.0 * labels - 1
        margins = np.zeros(len(texts))
        folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
        for fold in range(CALIBRATION_FOLDS):
            train_rows, held_out_rows = np.flatnonzero(folds != fold), np.flatnonzero(
                folds == fold
            )
            model = SupportVectorModel.fit(
                [texts[row] for row in train_rows], signs[train_rows], cost, seed
            )
            margins[held_out_rows] = [model.margin(texts[row]) for row in held_out_rows]
        return cls(
            SupportVectorModel.fit(texts, signs, cost, seed),
            *_fit_sigmoid(margins, signs),
        )

    def score_batch(self, texts: pa.Array) -> pa.Array:
        margins = np.array(
            [self.model.margin(features) for features in _iter_features(texts)]
        )
        return pa.array(_sigmoid(self.slope * margins + self.offset))

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return the probability of label 1 for each full text. Null or empty texts are scored on the bias alone."""
        return map_texts(spark, self.score_batch, text_column, "double")

    def classify(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` and ``predicted``, which is 1 when ``score >= threshold``."""
        score = self.score(documents.sparkSession, text_column)
        scored = documents.select(
            F.col(id_column).alias("doc_id"), score.alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_accepted(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to the rows that :meth:`classify` predicts as 1, keeping all columns."""
        return documents.filter(
            self.score(documents.sparkSession, text_column) >= threshold
        )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_fit_rows: int = MAX_FIT_ROWS,
    max_fit_ngrams: int = MAX_FIT_NGRAMS,
    cost: float = COST,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityClassifier:
    """Train a binary classifier on labels 0 and 1, using only text features.

    Training uses a pseudorandom sample of untruncated labelled texts: at most ``max_fit_rows`` texts, whose
    distinct n-gram counts sum to at most ``max_fit_ngrams``. These limits bound memory use, at four bytes per n-gram.

    Null ids, other label values and ids with conflicting labels are ignored. Rows are deduplicated by id.
    With a single class, every score is biased towards that class; with no labels, every text scores 0.5.
    """
    spark = documents.sparkSession
    label = F.col("label")
    labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("id")
        .agg(F.avg(label).alias("label"))
        .filter(label.isin(0, 1))
    )
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    sort_keys = [F.xxhash64(F.lit(seed), "id").alias("draw"), "id"]
    with intermediates(spark):
        matched_labels = labels.join(texts.select("id").distinct(), "id").select(
            *sort_keys, label
        )
        sampled_labels = materialize(
            matched_labels.orderBy("draw", "id").limit(max_fit_rows)
        )
        features = map_texts(spark, _pack_features, "text", "binary").alias("features")
        sample = texts.join(F.broadcast(sampled_labels), "id").select(
            "draw", label, features
        )
        sample = materialize(
            sample.groupBy("draw", label).agg(F.min("features").alias("features"))
        )
        sizes = sorted(sample.select("draw", F.length("features") / 4).collect())
        n_train = np.searchsorted(
            np.cumsum([n_ngrams for _, n_ngrams in sizes]), max_fit_ngrams, "right"
        )
        train_table = (
            sample.filter(F.col("draw") < sizes[n_train].draw)
            if n_train < len(sizes)
            else sample
        ).toArrow()
    train_table = train_table.sort_by("draw")
    ngrams, offsets = from_binary(train_table["features"].combine_chunks(), "<i4")
    return QualityClassifier.fit(
        np.split(ngrams, offsets[1:])[:-1], train_table["label"].to_numpy(), cost, seed
    )
