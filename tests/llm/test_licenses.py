"""Tests for license detection. All documents are synthetic and embed real license text."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import combinations_with_replacement

import pytest

from lossbook.llm import queries
from lossbook.llm.license_templates import FULL_TEXTS, TEMPLATES
from lossbook.llm.licenses import (
    MIN_DICE,
    TemplateIndex,
    extract_bigrams,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_records

INDEX = TemplateIndex(TEMPLATES, MIN_DICE)


def find_license_matches(text: str) -> list[tuple[str, str]]:
    return [(name, text[start:end]) for name, _, start, end in INDEX.matches(text)]


def format_license_text(name: str) -> str:
    """Format a license in its usual layout: line-wrapped, with a paragraph for each condition and the disclaimer."""
    paragraph_break_pattern = (
        r" (?=[123]\. |The above copyright|(?:The|This) software is provided)"
    )
    return "\n\n".join(
        map(
            textwrap.fill,
            re.split(paragraph_break_pattern, " ".join(FULL_TEXTS[name].split())),
        )
    )


def test_every_template_matches_its_own_license():
    assert all(
        find_license_matches(license_text) == [(name, license_text)]
        for name, license_text in TEMPLATES
    )


def test_dice_coefficient_matches_hand_computed_value():
    index = TemplateIndex(
        [("Second", "a b c d e"), ("First", "a b c d e"), ("No bigram", "a")], 0.75
    )
    assert list(index.matches("A, b; C d x")) == [("First", 0.75, 0, 11)]
    assert list(index.matches("a b c x y")) == []


def test_detects_rewrapped_license_comment_between_paragraphs():
    comment = textwrap.indent(
        textwrap.fill(FULL_TEXTS["BSD-3-Clause"].upper().replace("HOLDER", "OWNER")),
        " * ",
    )
    assert find_license_matches(
        f"{generate_text(1, 300)}\n\n{comment}\n *\n{generate_text(2, 300)}"
    ) == [("BSD-3-Clause", comment)]


def test_detects_notices_as_lines_and_sentences():
    line = "Licenced under ＣＣ BY-SA 4.0"
    sentence = "All rights reserved."
    text = f"É 😀 {generate_text(1, 50)}\n{line}\n{generate_text(2, 30)}. {sentence} {generate_text(3, 9)}"
    assert find_license_matches(text) == [
        ("CC-BY-SA-4.0", line),
        ("All-Rights-Reserved", sentence),
    ]


@pytest.mark.parametrize("margin", ["", "# ", " * "])
@pytest.mark.parametrize("name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"])
def test_detects_multi_paragraph_license_in_long_document(name, margin):
    license_text = textwrap.indent(format_license_text(name), margin, lambda line: True)
    prefix = f"{generate_text(1, 300)}\n\nCopyright (c) 2020 Example\n\n"
    text = f"{prefix}{license_text}\n\n{generate_text(2, 300)}"
    assert list(INDEX.matches(text)) == [
        (name, 1.0, len(prefix), len(prefix) + len(license_text))
    ]


@pytest.mark.parametrize("width", [20, 47, 72, 10_000])
def test_detects_wrapped_notice_inside_paragraph(width):
    for name, license_text in FULL_TEXTS.items():
        paragraph = f"{generate_text(1, 200)}. {' '.join(license_text.split()).rstrip('.')}. {generate_text(2, 200)}"
        text = textwrap.fill(paragraph, width, break_long_words=False)
        assert [match[:2] for match in INDEX.matches(text)] == [(name, 1.0)]


def test_detects_adjacent_licenses_separately():
    licenses = [
        (name, format_license_text(name))
        for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "MIT", "ISC")
    ]
    licenses.insert(3, ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"))
    assert (
        find_license_matches("\n\n".join(license_text for _, license_text in licenses))
        == licenses
    )


def test_prefers_full_wrapped_notice_over_its_first_line():
    notice = "Licensed under the GNU General Public License, version\n3."
    assert find_license_matches(
        f"{generate_text(1, 50)}\n{notice}\n{generate_text(2, 50)}"
    ) == [("GPL-3.0", notice)]


def test_detects_every_occurrence_of_repeated_notice():
    notice = "Released under\nthe MIT License."
    assert (
        find_license_matches("\n".join([generate_text(1, 50), *[notice] * 10_000]))
        == [("MIT", notice)] * 10_000
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.7, 0.85, 1.0])
def test_search_matches_brute_force_over_all_line_ranges(min_dice):
    rng = random.Random(0)
    for _ in range(150):
        lines = [" ".join(rng.choices("abcde", k=rng.randint(1, 4))) for _ in range(14)]
        templates = [
            (name, " ".join(lines[rng.randrange(10) :][: rng.randint(2, 6)]))
            for name in "XYZ"
        ]
        text, candidates, expected = "\n".join([generate_text(0, 200), *lines]), [], []
        spans = [line.span() for line in re.finditer(".+", text)][1:]
        for (start, _), (_, end) in combinations_with_replacement(spans, 2):
            bigrams = extract_bigrams(text[start:end])
            neg_dice, name = min(
                (
                    -2
                    * len(bigrams & extract_bigrams(t))
                    / (len(bigrams) + len(extract_bigrams(t))),
                    n,
                )
                for n, t in templates
            )
            candidates.append((neg_dice, -len(bigrams), end - start, start, end, name))
        for neg_dice, _, _, start, end, name in sorted(candidates):
            if -neg_dice >= min_dice and all(
                end <= other[2] or other[3] <= start for other in expected
            ):
                expected.append((name, -neg_dice, start, end))
        assert list(TemplateIndex(templates, min_dice).matches(text)) == sorted(
            expected, key=lambda match: match[2]
        )


def test_ignores_incidental_license_mention():
    assert (
        find_license_matches(
            "We argued for hours about whether the MIT License suits a book of poems."
        )
        == []
    )


@pytest.mark.parametrize(
    ("min_dice", "share_left"), [(0.5, 0.7), (0.8, 0.3), (0.85, 0.2), (1.0, 0.02)]
)
def test_size_bounds_prune_templates_without_false_negatives(min_dice, share_left):
    index = TemplateIndex(TEMPLATES, min_dice)
    rng = random.Random(0)
    n_candidates = 0
    templates = [
        (name, extract_bigrams(license_text)) for name, license_text in TEMPLATES
    ]
    for seed in range(400):
        words = [
            word
            for word in rng.choice(TEMPLATES[:40])[1].split()
            if rng.random() > 0.05
        ]
        bigrams = extract_bigrams(
            f"{' '.join(words)} {generate_text(seed, rng.randrange(8))}"
        )
        candidates = index.candidates(
            len(bigrams),
            sum(
                any(bigram in template_bigrams for _, template_bigrams in templates)
                for bigram in bigrams
            ),
        )
        for name, template_bigrams in templates:
            assert (name, template_bigrams) in candidates or 2 * len(
                bigrams & template_bigrams
            ) / (len(bigrams) + len(template_bigrams)) < min_dice
        n_candidates += len(candidates)
    assert n_candidates < share_left * 400 * len(templates)


def test_edge_case_rows(spark):
    dual_license_text = "Released under the MIT License.\nLicensed under CC BY 4.0"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, dual_license_text, None)] * 2,
        (9, f"{generate_text(0, 100_000)}\nAll rights reserved"),
    ]
    docs = with_conflicting_columns(
        create_documents(spark, rows), "license", "m", "rank"
    )
    scanned = collect_records(scan_licenses(docs))
    assert [
        (row["license"], row["dice"], len(row["license_matches"])) for row in scanned
    ] == [
        *[(None, None, 0)] * len(EDGE_CASE_TEXTS),
        *[("CC-BY-4.0", 1.0, 2)] * 2,
        ("All-Rights-Reserved", 1.0, 1),
    ]
    assert_conflicting_columns_preserved(scanned, "m", "rank")
    assert collect_records(scan_licenses(docs.filter("false"))) == []


def test_query_detects_exactly_the_declared_licenses(spark, medium):
    license_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0",
        "MIT License": "MIT",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Apache License": "Apache-2.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    scanned_df = queries.license_scan(spark, medium)
    actual = {
        row["doc_id"]: {match["license"] for match in row["license_matches"]}
        for row in collect_records(scanned_df)
    }
    expected = {
        doc_id: {
            license_by_phrase[phrase] for phrase in license_by_phrase if phrase in text
        }
        for doc_id, text in read_texts(medium).items()
    }
    assert actual == expected and any(expected.values())
    plan = get_executed_plan(scanned_df)
    assert "Exchange" not in plan and plan.count("find_licenses(") == 1
