"""Score texts with a hidden Markov language model and a unigram baseline.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Hidden
states emit the end token and frequent words as dedicated symbols. Any other word is emitted as its
suffix class, and then drawn from that class in proportion to its count plus one. As a result, every
training word has its own probability, each class reserves probability mass for unknown words, and the
state tables have a fixed size while the word count table grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.arithmetic import total
from cohortline.llm.markov import MarkovModel
from cohortline.llm.ragged import (
    from_binary,
    sizes_to_offsets,
    sum_segments,
    to_binary,
    to_lists,
)
from cohortline.llm.workers import (
    map_texts,
    chunk_by_size,
    broadcast_model,
    ship_library,
    iter_text_chunks,
    encode_utf8,
)
from cohortline.operators.linkage import look_up
from cohortline.runtime import intermediates, materialize

N_STATES = 16
N_ITERATIONS = 5
MAX_WORD_SYMBOLS = 16_384
MIN_WORD_SYMBOL_COUNT = 5
MAX_LEXICON_WORDS = 262_144
WINDOW_TOKENS = 256
CLASS_BITS = 11
N_CLASSES = 1 << CLASS_BITS

_TOKENS_PER_BATCH = 200_000
_WORDS_PER_FLUSH = 300_000
# A space can never be a word, so it is safe to use as the end-of-text token.
_END_TOKEN = b" "


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all texts as a flat array, and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    offsets = word_lists.offsets.to_numpy()
    non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
    offsets = np.searchsorted(non_empty, offsets)
    tokens = pa.concat_arrays([words, pa.array([_END_TOKEN])]).take(
        np.insert(non_empty, offsets[1:], len(words))
    )
    return tokens, offsets + np.arange(len(offsets))


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash each word's last three bytes to a suffix class."""
    data, offsets = from_binary(words)
    suffixes = np.zeros(len(words), np.uint32)
    for i in (1, 2, 3):
        suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
    return (suffixes * np.uint32(0x9E3779B1) >> (32 - CLASS_BITS)).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within a partition, flushing at a size limit to bound memory use."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
        table = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        words = table["values"].combine_chunks()
        return pa.table(
            {"word": words, "ending": _hash_suffixes(words), "n": table["counts_sum"]}
        ).to_batches()

    partial_counts = []
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            partial_counts.append(pc.value_counts(_tokenize(batch["text"][chunk])[0]))
            if sum(map(len, partial_counts)) > _WORDS_PER_FLUSH:
                yield from merge_counts(partial_counts)
                partial_counts = []
    if partial_counts:
        yield from merge_counts(partial_counts)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens and their counts. The first ``n_own`` tokens have dedicated symbols.

    Symbol ids cover the suffix classes first, then those tokens. For each symbol, ``masses`` holds the sum
    of the add-one smoothed counts of the words it represents, including one unknown word per class.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in the lexicon."""
        indices = pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()
        symbols = indices + N_CLASSES
        fallback_positions = np.flatnonzero(indices >= self.n_own)
        symbols[fallback_positions] = _hash_suffixes(tokens.take(fallback_positions))
        return symbols.astype("<u2"), np.append(self.counts, 0)[indices]

    def symbols(self, texts: pa.Array) -> pa.Array:
        tokens, offsets = _tokenize(texts)
        return to_binary(self.look_up(tokens)[0], offsets)

    def own_part(self) -> Lexicon:
        """Return a lexicon of only the tokens with dedicated symbols. It produces the same symbols."""
        return Lexicon(
            self.words.take(np.arange(self.n_own)),
            self.counts[: self.n_own],
            self.n_own,
            self.masses,
        )


def _compute_partial_scores(
    texts: pa.Array, lexicon: Lexicon, states: MarkovModel
) -> pa.Array:
    """Compute the score terms that need only the lexicon, and list the words whose counts still need a lookup."""
    tokens, offsets = _tokenize(texts)
    symbols, counts = lexicon.look_up(tokens)
    missing_positions = np.flatnonzero(counts == 0)
    columns = {
        "n_tokens": np.diff(offsets),
        "n_known": sum_segments(counts > 0, offsets),
        "log_counts": sum_segments(np.log10(counts + 1), offsets),
        "log_rest": states.log_likelihoods(symbols, offsets)
        - sum_segments(np.log10(lexicon.masses)[symbols], offsets),
        "unlisted": to_lists(
            tokens.take(missing_positions), np.searchsorted(missing_positions, offsets)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _fit_lexicon(
    word_counts: DataFrame, own_symbols: int, listed_words: int
) -> Lexicon:
    """Select the most frequent words using a histogram of counts, which avoids sorting the full vocabulary."""
    bins = word_counts.groupBy(F.floor(16 * F.log2("n"))).agg(
        F.min("n").alias("least"), F.count("*").alias("n_words")
    )
    bins = sorted(bins.collect(), reverse=True)

    def get_count_threshold(max_words: int) -> float:
        running_totals = accumulate(row.n_words for row in bins)
        return min(
            (
                row.least
                for row, n_words in zip(bins, running_totals)
                if n_words <= max_words
            ),
            default=math.inf,
        )

    symbol_threshold = max(get_count_threshold(own_symbols), MIN_WORD_SYMBOL_COUNT)
    top_words = word_counts.filter(
        F.col("n") >= min(symbol_threshold, get_count_threshold(listed_words))
    ).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    counts = top_words["n"].to_numpy()
    class_masses = np.ones(N_CLASSES, np.int64)
    for suffix_class, mass in (
        word_counts.filter(F.col("n") < symbol_threshold)
        .groupBy("ending")
        .agg(F.expr("sum(n + 1)"))
        .collect()
    ):
        class_masses[suffix_class] += mass
    word_masses = counts[counts >= symbol_threshold] + 1
    return Lexicon(
        top_words["word"].combine_chunks(),
        counts,
        len(word_masses),
        np.concatenate([class_masses, word_masses]),
    )


def _split_into_windows(offsets: np.ndarray, window_tokens: int) -> np.ndarray:
    """Split sequences into consecutive windows and return the window offsets."""
    n_windows = -(-np.diff(offsets) // window_tokens)
    window_indices = np.arange(n_windows.sum()) - np.repeat(
        sizes_to_offsets(n_windows)[:-1], n_windows
    )
    return np.append(
        np.repeat(offsets[:-1], n_windows) + window_indices * window_tokens, offsets[-1]
    )


def _run_baum_welch_step(
    sequences: DataFrame, model: MarkovModel, window_tokens: int
) -> MarkovModel:
    """Run one Baum-Welch step, summing expected counts per partition and then across partitions by matrix row."""
    broadcast = broadcast_model(sequences.sparkSession, model)
    state_columns = [f"state_{state}" for state in range(len(model.start))]
    shape = (1 + len(state_columns) + len(model.emission), len(state_columns))

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            symbols, offsets = from_binary(batch["symbols"], "<u2")
            offsets = _split_into_windows(offsets, window_tokens)
            for chunk in chunk_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                counts += broadcast.value.expected_counts(
                    symbols[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                )
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [rows, *np.ascontiguousarray(counts[rows].T, np.float32)],
            ["row", *state_columns],
        )

    partial_counts = sequences.mapInArrow(
        run_e_step,
        ", ".join(["row long", *[f"{name} float" for name in state_columns]]),
    )
    totals = partial_counts.groupBy("row").sum(*state_columns).toArrow()
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in totals.columns[1:]]
    )
    return MarkovModel.from_counts(counts)


@dataclass(frozen=True)
class LanguageModel:
    """A model trained by :func:`fit_language_model`. ``word_counts`` is a materialized table of all training tokens."""

    word_counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    states: MarkovModel

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score each text with the exact forward algorithm, without truncation.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
        log10 probabilities: ``base_score`` from add-one smoothed unigram counts, and the model's ``score``.

        Each input row produces one output row, including duplicates and rows with a null id. A null or
        empty text contains only the end token, and other columns are ignored. Only words missing from the
        lexicon are shuffled to join with their counts, and those that are frequent in the input are salted.
        """
        schema = "n_tokens long, n_known long, log_counts double, log_rest double, unlisted array<binary>"
        score_fn = partial(
            _compute_partial_scores, lexicon=self.lexicon, states=self.states
        )
        partial_scores = map_texts(
            documents.sparkSession, score_fn, text_column, schema
        ).alias("read")
        scores_df = documents.select(
            F.col(id_column).alias("doc_id"), partial_scores
        ).select("doc_id", "read.*")
        # Materialize so that the generated row ids stay stable across retries.
        scores_df = materialize(
            scores_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_df = look_up(
            scores_df.select("row", F.explode("unlisted").alias("word")),
            self.word_counts,
            ["word"],
        )
        rare_df = rare_df.groupBy("row").agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_rare"),
        )
        scores_df = scores_df.join(rare_df, "row", "left").fillna(
            0, ["n_rare", "log_rare"]
        )
        log_counts = F.col("log_counts") + F.col("log_rare")
        return scores_df.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("n_rare")).alias("n_known"),
            F.lit(self.n_tokens).cast("long").alias("train_tokens"),
            (
                log_counts
                - F.col("n_tokens") * math.log10(self.n_tokens + self.n_distinct + 1)
            ).alias("base_score"),
            (log_counts + F.col("log_rest")).alias("score"),
        )


def fit_language_model(
    documents: DataFrame,
    n_states: int = N_STATES,
    n_iterations: int = N_ITERATIONS,
    own_symbols: int = MAX_WORD_SYMBOLS,
    listed_words: int = MAX_LEXICON_WORDS,
    window_tokens: int = WINDOW_TOKENS,
    seed: int = 0,
    text_column: str = "text",
) -> LanguageModel:
    """Count all tokens in the corpus and train the hidden Markov model on them with Baum-Welch.

    At most ``own_symbols`` words get dedicated emission symbols. The counts of up to ``listed_words`` words
    are broadcast, which reduces shuffling without affecting scores. Training splits each text into consecutive
    windows of ``window_tokens``, which bounds the memory of the backward pass without dropping tokens.

    A null text is treated as empty, and rows are not deduplicated. If the input is empty, all words are unknown.
    """
    if N_CLASSES + own_symbols > 2**16:
        raise ValueError(f"own_symbols must be at most {2**16 - N_CLASSES:,}")
    spark = documents.sparkSession
    ship_library(spark)
    texts = documents.select(encode_utf8(text_column).alias("text"))
    word_counts = texts.mapInArrow(_count_words, "word binary, ending int, n long")
    word_counts = materialize(
        word_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    n_tokens, n_distinct = word_counts.agg(total("n"), F.count("*")).first()
    lexicon = _fit_lexicon(word_counts, own_symbols, listed_words)

    with intermediates(spark):
        symbols = map_texts(spark, lexicon.own_part().symbols, text_column, "binary")
        sequences = materialize(documents.select(symbols.alias("symbols")))
        prefixes = sequences.select(
            F.substring("symbols", 1, 2 * window_tokens).alias("symbols")
        )
        sampled_rows = prefixes.orderBy(
            F.length("symbols").desc(), F.xxhash64(F.lit(seed), "symbols")
        ).take(n_states)
        examples = [np.frombuffer(row.symbols, "<u2") for row in sampled_rows]
        hmm = MarkovModel.seeded(lexicon.masses, examples, n_states, seed)
        for _ in range(n_iterations):
            hmm = _run_baum_welch_step(sequences, hmm, window_tokens)
    return LanguageModel(word_counts.drop("ending"), n_tokens, n_distinct, lexicon, hmm)
