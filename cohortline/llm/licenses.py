"""Detect license notices by aligning texts with templates, using a word-level patience diff."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.license_notices import build_notice_templates
from cohortline.llm.workers import map_texts

MIN_COVERAGE = 0.8
# A notice may span up to MAX_STRETCH times its template's length, plus SLACK_WORDS on either side.
MAX_STRETCH, SLACK_WORDS = 2, 3

Pair = tuple[int, int]

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+(?:(?<=\d)\.\d+)*")
_NOTICE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def find_longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of sorted pairs whose second elements also increase, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(words: Sequence[str], span: range) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for pos in span:
        positions[words[pos]].append(pos)
    return positions


def _find_anchors(
    template: Sequence[str], text: Sequence[str], left: range, right: range
) -> list[Pair]:
    """Return the longest ordered chain of words occurring once in each range, or else their rarest common word."""
    left_index = _index_word_positions(template, left)
    right_index = _index_word_positions(text, right)
    common = [
        (left_index[word], right_index[word])
        for word in left_index
        if word in right_index
    ]
    if unique := [
        (in_left[0], in_right[0])
        for in_left, in_right in common
        if len(in_left) == len(in_right) == 1
    ]:
        return find_longest_increasing_subsequence(unique)
    if not common:
        return []
    in_left, in_right = min(
        common, key=lambda positions: len(positions[0]) * len(positions[1])
    )
    expected_pos = right.start + (in_left[0] - left.start + 0.5) * len(right) / len(
        left
    )
    return [(in_left[0], min(in_right, key=lambda pos: abs(pos + 0.5 - expected_pos)))]


def align(template: Sequence[str], text: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, increasing in both sequences.

    Anchors split the sequences into gaps. Within a gap, equal words adjacent to an anchor are matched first.
    The remainder is aligned the same way, since a repeated word may be unique within the gap.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(template)), range(len(text)))]
    while gaps:
        left, right = gaps.pop()
        while left and right and left.start > 0 and template[left[0]] == text[right[0]]:
            pairs.append((left[0], right[0]))
            left, right = left[1:], right[1:]
        while (
            left
            and right
            and left.stop < len(template)
            and template[left[-1]] == text[right[-1]]
        ):
            pairs.append((left[-1], right[-1]))
            left, right = left[:-1], right[:-1]
        if left and right and (anchors := _find_anchors(template, text, left, right)):
            pairs += anchors
            gap_bounds = pairwise(
                [(left.start - 1, right.start - 1), *anchors, (left.stop, right.stop)]
            )
            gaps += [
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in gap_bounds
            ]
    return sorted(pairs)


class _Match(NamedTuple):
    n_aligned: int
    coverage: float
    license: str
    words: range


@dataclass(frozen=True)
class _Template:
    license: str
    words: tuple[str, ...]
    key_places: tuple[int, ...]
    key_words: frozenset[str]

    @classmethod
    def parse(cls, name: str, template_text: str) -> _Template:
        words, keyword_positions = [], []
        for i, part in enumerate(re.split(r"[\[\]]", template_text)):
            part_words = [word.lower() for word in _WORD.findall(part)]
            if i % 2:
                keyword_positions += range(len(words), len(words) + len(part_words))
            words += part_words
        if not keyword_positions:
            raise ValueError(f"a notice of {name} needs a word in [brackets]")
        return cls(
            name,
            tuple(words),
            tuple(keyword_positions),
            frozenset(words[pos] for pos in keyword_positions),
        )

    @property
    def lead_word(self) -> str:
        return self.words[self.key_places[0]]

    def matches(
        self, text: list[str], lead_positions: list[int], min_coverage: float
    ) -> Iterator[_Match]:
        """Yield matches by aligning the template with a window around each occurrence of its first keyword.

        Each window is clipped to exclude occurrences that must belong to an adjacent notice.
        """
        prefix = self.words[: self.key_places[0]]
        suffix = self.words[self.key_places[0] :]
        for i, pos in enumerate(lead_positions):
            prev_idx = i - 1 - prefix.count(self.lead_word)
            next_idx = i + suffix.count(self.lead_word)
            min_start = lead_positions[prev_idx] + 1 if prev_idx >= 0 else 0
            max_end = (
                lead_positions[next_idx]
                if next_idx < len(lead_positions)
                else len(text)
            )
            start = max(min_start, pos - MAX_STRETCH * len(prefix) - SLACK_WORDS)
            window = text[
                start : min(max_end, pos + MAX_STRETCH * len(suffix) + SLACK_WORDS)
            ]
            if (
                sum(map(set(window).__contains__, self.words)) / len(self.words)
                < min_coverage
            ):
                continue
            aligned = dict(align(self.words, window))
            coverage = len(aligned) / len(self.words)
            if coverage >= min_coverage and all(
                keyword_pos in aligned for keyword_pos in self.key_places
            ):
                word_range = range(
                    start + min(aligned.values()), start + max(aligned.values()) + 1
                )
                yield _Match(len(aligned), coverage, self.license, word_range)


class LicenseScanner:
    """Finds passages containing at least ``min_coverage`` of a template's words, in order, and all its keywords."""

    def __init__(
        self, notices: Iterable[tuple[str, str]], min_coverage: float = MIN_COVERAGE
    ):
        self._min_coverage = min_coverage
        self._templates: dict[str, list[_Template]] = defaultdict(list)
        for template in (_Template.parse(*notice) for notice in notices):
            self._templates[template.lead_word].append(template)

    def scan(self, text: str) -> list[dict]:
        """Return the notices in a text, best first. Overlaps resolve to the tighter, more complete alignment."""
        words = list(map(str.lower, _WORD.findall(text)))
        word_set = set(words)
        lead_words = [word for word in self._templates if word in word_set]
        candidates = [
            template
            for word in lead_words
            for template in self._templates[word]
            if template.key_words <= word_set
            and sum(map(word_set.__contains__, template.words)) / len(template.words)
            >= self._min_coverage
        ]
        if not candidates:
            return []
        index = _index_word_positions(words, range(len(words)))
        spans = [word.span() for word in _WORD.finditer(text)]
        matches = [
            m
            for tmpl in candidates
            for m in tmpl.matches(words, index[tmpl.lead_word], self._min_coverage)
        ]
        notices, matched_positions = [], set()
        for match in sorted(
            matches,
            key=lambda m: (len(m.words) - 3 * m.n_aligned, -m.coverage, m.license),
        ):
            if matched_positions.isdisjoint(match.words):
                matched_positions.update(match.words)
                start = spans[match.words[0]][0]
                end = spans[match.words[-1]][1]
                notices.append(
                    {
                        "license": match.license,
                        "coverage": match.coverage,
                        "start": start,
                        "end": end,
                    }
                )
        return notices

    def scan_batch(self, texts: pa.Array) -> pa.Array:
        """Run :meth:`scan` on a batch. A fast regex prefilter skips texts without any template's first keyword."""
        lead_pattern = "|".join(map(re.escape, self._templates))
        strings = texts.cast(pa.binary()).view(pa.string())
        hits = pc.match_substring_regex(
            strings, lead_pattern, ignore_case=True
        ).to_pylist()
        notices = [
            self.scan(text.as_py().decode(errors="replace")) if hit else []
            for text, hit in zip(texts, hits)
        ]
        return pa.array(notices, pa.list_(_NOTICE))


def scan_licenses(
    documents: DataFrame,
    notices: Iterable[tuple[str, str]] | None = None,
    min_coverage: float = MIN_COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, all its ``notices``, and the ``license`` and ``coverage`` of the best match.

    Each notice has a ``license``, the ``coverage`` of its template, and zero-based character offsets ``start``
    and ``end`` (exclusive). The ``notices`` argument overrides the built-in (license, template) pairs; see
    :mod:`cohortline.llm.license_notices`. Matching ignores case, punctuation and line breaks, and ties are
    broken by license name in ascending order.

    The output has one row per input row, including duplicates and rows with a null id. A text with no notice,
    such as a null or empty one, gets a null license and coverage 0. Texts are scanned in full, other
    columns are ignored, and no shuffle is required.
    """
    scanner = LicenseScanner(
        build_notice_templates() if notices is None else notices, min_coverage
    )
    return_type = (
        "array<struct<license: string, coverage: double, start: long, end: long>>"
    )
    notices_col = map_texts(
        documents.sparkSession, scanner.scan_batch, text_column, return_type
    )
    best = F.get("notices", 0)
    return documents.select(
        F.col(id_column).alias("doc_id"), notices_col.alias("notices")
    ).select(
        "doc_id",
        best["license"].alias("license"),
        F.nvl(best["coverage"], F.lit(0.0)).alias("coverage"),
        "notices",
    )
