"""Per-document token counts for a unigram tokenizer, computed without materializing the tokens."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortline.llm.ragged import FragmentCache, is_utf8_char_start, sum_segments
from cohortline.llm.workers import map_texts

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


class UnigramCounter:
    """Counts the tokens in the Viterbi segmentation of normalized text, following the unigram tokenizer's rules.

    - Scores are summed in double precision. Ties go to the path with the longer final piece.
    - A character with no single-character piece in the vocabulary may be treated as unknown.
    - With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise,
      consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._matcher = ahocorasick.Automaton()
        self._inseparable = np.tile(~is_utf8_char_start(np.arange(256)), 256)
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score, 1))
            self._inseparable[
                self._byte_pairs(np.frombuffer(piece.encode(), np.uint8))
            ] = True
        self._matcher.make_automaton()

    @staticmethod
    def _byte_pairs(content: np.ndarray) -> np.ndarray:
        return content[:-1].astype(np.uint16) << 8 | content[1:]

    def cuts(self, content: np.ndarray) -> np.ndarray:
        """Return UTF-8 byte positions that are safe to split at because no piece contains the surrounding byte pair."""
        positions = (
            np.flatnonzero(~self._inseparable.take(self._byte_pairs(content))) + 1
        )
        if self._byte_fallback:
            return positions
        # Runs of unknown characters must not be split. An in-vocabulary word-start marker is never part of one.
        at_word_start = content.take(
            positions[:, None] + np.arange(3), mode="clip"
        ) == list(WORD_START.encode())
        return positions[at_word_start.all(axis=1) & (WORD_START in self._characters)]

    def _edges(self, text: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Return lattice edges as ``(last_index, (length, score, n_tokens))``, ordered by index, then longest first.

        ``n_tokens == 0`` marks a character in an unknown run.
        """
        matches = self._matcher.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown_edges = [
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for index, character in enumerate(text)
            if character not in self._characters
        ]
        return iter(sorted([*matches, *unknown_edges], key=lambda edge: edge[0]))

    def count(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for last_index, (length, score, n_tokens) in self._edges(text):
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                if not n_tokens:
                    n_tokens = int(start not in unknown_ends)
                    unknown_ends.add(end)
                best_scores[end], counts[end] = path_score, counts[start] + n_tokens
        return counts[-1]


class PieceVocabulary:
    """Loads a SentencePiece model's normalizer, pieces and scores as a unigram vocabulary."""

    def __init__(self, model_file: str):
        self._model = Path(model_file).read_bytes()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _cache(self) -> FragmentCache:
        model = self._processor
        ids = range(len(self._processor))
        exclusion_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in exclusion_checks)
        }
        counter = UnigramCounter(scores, byte_fallback=any(map(model.is_byte, ids)))
        return FragmentCache(
            counter.cuts,
            lambda texts: [counter.count(text).to_bytes(4, "little") for text in texts],
        )

    def count_batch(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._processor.normalize(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        return pa.array(
            sum_segments(*self._cache(pa.array(normalized, pa.large_string())))
        )


def count_tokens(
    documents: DataFrame,
    model_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, the token count of its full text excluding BOS and EOS.

    Texts are segmented with a unigram model built from the pieces and scores in the SentencePiece ``model_file``;
    see :class:`UnigramCounter`. For a BPE model file, the count may differ from what its merges would produce.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty texts
    have 0 tokens. Other columns are ignored, and no shuffle is required.
    """
    n_tokens = map_texts(
        documents.sparkSession,
        PieceVocabulary(model_file).count_batch,
        text_column,
        "long",
    )
    return documents.select(
        F.col(id_column).alias("doc_id"), n_tokens.alias("n_tokens")
    )
