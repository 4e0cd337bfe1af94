"""Tests for patience alignment and license notice detection."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortline.llm.license_notices import build_notice_templates
from cohortline.llm.licenses import (
    LicenseScanner,
    align,
    find_longest_increasing_subsequence,
    scan_licenses,
)
from cohortline.llm.queries import license_notices
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
)

SCANNER = LicenseScanner(build_notice_templates())
LICENSE_BY_LINE = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def rises(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


def licenses_in(text):
    return sorted(
        (notice["license"], round(notice["coverage"], 2))
        for notice in SCANNER.scan(text)
    )


@given(st.permutations(range(8)))
def test_patience_sorting_finds_longest_increasing_subsequence(permutation):
    pairs = list(enumerate(permutation))
    subsequence = find_longest_increasing_subsequence(list(enumerate(permutation)))
    assert (
        rises(subsequence)
        and set(subsequence) <= set(pairs)
        and not any(map(rises, combinations(pairs, len(subsequence) + 1)))
    )


@given(st.text("abcde", max_size=12), st.text("abcdef", max_size=20))
def test_align_matches_equal_words_in_order(template, text):
    pairs = align(template, text)
    assert rises(pairs) and all(
        template[template_pos] == text[text_pos] for template_pos, text_pos in pairs
    )
    assert bool(pairs) == bool(set(template) & set(text))
    assert align(template, template) == [(pos, pos) for pos in range(len(template))]


def test_align_uses_repeated_words_as_anchors_within_gaps():
    assert align("AxByCxD", "A-x-B-y-C-x-D") == [(pos, 2 * pos) for pos in range(7)]


def test_detects_every_notice_template_in_surrounding_text():
    for name, template in build_notice_templates():
        notice = template.replace("[", "").replace("]", "")
        assert licenses_in(
            f"the of this {generate_text(20, 1)}\n{notice}\nand the {generate_text(20, 2)}"
        ) == [(name, 1.0)], notice


def test_detects_edited_notices_and_rejects_near_misses():
    edited_notice = (
        "# THIS work is hereby\n# licensed under GNU General Public License version 3"
    )
    assert licenses_in(edited_notice) == [("GPL-3.0", 0.92)]
    assert licenses_in("Released under the XYZ License.") == []
    assert licenses_in("License MIT the under released") == []
    assert (
        licenses_in(
            f"Released under {generate_text(50, 0)} the mit {generate_text(50, 1)} license"
        )
        == []
    )
    assert licenses_in("Licensed under the Apache License, Version 1.1") == []


def test_detects_adjacent_and_repeated_notices():
    text = "\n".join(line for line in LICENSE_BY_LINE for _ in range(3))
    assert licenses_in(text) == sorted(
        3 * [(name, 1.0) for name in LICENSE_BY_LINE.values()]
    )


def test_notice_span_uses_character_offsets():
    text = "İ😀é " * 5 + "released under the “MIT” license, é"
    (notice,) = SCANNER.scan(text)
    assert text[notice["start"] : notice["end"]] == "released under the “MIT” license"


def test_scan_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    rows = [
        *make_edge_case_rows(),
        (99, generate_text(50_000, 3) + " House Rules apply here"),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, rows), [("house", "[house] rules apply here too")]
    )
    assert_rows_equal(
        result_df.drop("notices"),
        [(i, None, 0.0) for i, _ in make_edge_case_rows()] + [(99, "house", 0.8)],
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_template_requires_bracketed_keyword():
    with pytest.raises(ValueError, match="brackets"):
        LicenseScanner([("vague", "some words")])


def test_license_notices_match_license_lines_in_stored_corpus(spark, medium_dir):
    texts = read_document_texts(medium_dir)
    expected = {
        i: sorted(
            LICENSE_BY_LINE[line]
            for line in LICENSE_BY_LINE
            for _ in range(text.count(line))
        )
        for i, text in texts.items()
    }
    rows = license_notices(spark, medium_dir).collect()
    assert {
        row.doc_id: sorted(notice.license for notice in row.notices) for row in rows
    } == expected
    assert any(expected.values())
