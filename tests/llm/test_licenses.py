"""Tests for licence scanning, compared with an exhaustive search of each text."""

import re

import pytest

from tests.builders import records, collect_sorted_tuples
from tests.llm.builders import (
    make_documents,
    make_edge_case_rows,
    random_prose,
    split_words,
)
from tickloom.llm.license_notices import TEMPLATES, Template
from tickloom.llm.licenses import BAND_ROWS, required_lsh_bands, scan_licenses


def collect_license_matches(spark, texts, **options) -> list[list[dict]]:
    scanned_df = scan_licenses(make_documents(spark, texts), **options).orderBy(
        "doc_id"
    )
    return [row["matches"] for row in records(scanned_df)]


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def test_detects_notices_regardless_of_offset_case_and_separators(spark, rng):
    cases = [(template, offset) for template in TEMPLATES for offset in (0, 7, 63, 700)]
    texts = [
        f"{random_prose(rng, offset)} {template.text.upper().replace(' ', ' * ')} {random_prose(rng, offset % 9)}"
        for template, offset in cases
    ]
    for (template, offset), matches in zip(
        cases, collect_license_matches(spark, texts), strict=True
    ):
        end = offset + len(shingles(template.text)) + 2
        assert [tuple(match.values()) for match in matches] == [
            (*template[:2], 1.0, offset, end)
        ]


def test_edited_notices_match_only_when_containment_meets_threshold(spark, rng):
    templates = [
        Template(str(n), "made_up", random_prose(rng, rng.randint(10, 150)))
        for n in range(25)
    ]
    texts, expected = [], []
    for template in templates * 12:
        words = split_words(template.text)
        for _ in range(rng.randint(0, len(words) // 8)):
            words.insert(rng.randrange(len(words)), "inserted")
        texts.append(
            f"{'filler ' * rng.randint(0, 500)}{' '.join(words)}{' filler' * 300}"
        )
        template_shingles = set(shingles(template.text))
        containment = len(template_shingles & set(shingles(texts[-1]))) / len(
            template_shingles
        )
        expected.append(
            [(template.license, containment)] if containment >= 0.85 else []
        )
    actual = collect_license_matches(spark, texts, templates=templates)
    assert [
        [(m["license"], m["containment"]) for m in matches] for matches in actual
    ] == expected
    assert 50 < sum(map(len, expected)) < 250


def test_matches_common_version_formats_and_ignores_unknown_versions(spark):
    cases = {
        "the Apache License 2.0": ["Apache-2.0"],
        "the Apache Licence, v2": ["Apache-2.0"],
        "the Apache 2.0 license": ["Apache-2.0"],
        "the GNU General Public License v3": ["GPL-3.0"],
        "the GNU General Public License v2.0": ["GPL-2.0"],
        "the terms of the GNU General Public License version 2": ["GPL-2.0"],
        "the GPLv3": ["GPL-3.0"],
        "the GNU Lesser General Public License v2.1": ["LGPL-2.1"],
        "the GNU LGPL v3": ["LGPL-3.0"],
        "the GNU Affero General Public License 3.0": ["AGPL-3.0"],
        "the Mozilla Public License v. 2.0": ["MPL-2.0"],
        "the Apache License 1.1": [],
        "the GNU Affero General Public License v. 1": [],
    }
    actual = collect_license_matches(
        spark, [f"This work is released under {name} by its maker." for name in cases]
    )
    assert [[match["license"] for match in matches] for matches in actual] == list(
        cases.values()
    )


def test_matches_are_ordered_by_position_and_ties_use_first_template(spark):
    duplicate_templates = [
        Template(name, "made_up", "free for all to use") for name in ("first", "second")
    ]
    text = f"Free for all to use. {'word ' * 100_000} All rights reserved."
    (matches,) = collect_license_matches(
        spark, [text], templates=[*TEMPLATES, *duplicate_templates]
    )
    assert [match["license"] for match in matches] == [
        "first",
        "LicenseRef-All-Rights-Reserved",
    ]


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.8])
def test_lsh_band_count_is_minimal_for_target_recall(similarity):
    bands = required_lsh_bands(similarity, 0.999)
    band_miss_probability = 1 - similarity**BAND_ROWS
    assert band_miss_probability**bands <= 0.001 < band_miss_probability ** (bands - 1)


def test_handles_edge_case_rows_empty_input_and_no_templates(odd_docs, no_docs):
    assert collect_sorted_tuples(scan_licenses(odd_docs), "matches") == [([],)] * len(
        make_edge_case_rows()
    )
    assert scan_licenses(odd_docs, templates=[]).where("size(matches) > 0").isEmpty()
    assert scan_licenses(no_docs).isEmpty()
