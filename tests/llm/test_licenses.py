"""Tests for license detection in synthetic text, against a brute-force sliding window search."""

import math
import random

import pyarrow as pa
import pytest

from tallyhouse.llm.license_templates import (
    MIT_GRANT,
    LicenseTemplate,
    build_default_templates,
)
from tallyhouse.llm.licenses import BAND_ROWS, LicenseIndex, scan_licenses
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import get_physical_plan, rows_of

TEMPLATES = build_default_templates()


@pytest.fixture(scope="module")
def index():
    return LicenseIndex(TEMPLATES, 80, 1e-5)


def shingles(text: str) -> list[tuple]:
    words = plain_words(text)
    return list(zip(words, words[1:], words[2:]))


def compute_containment_brute_force(
    text: str,
) -> dict[LicenseTemplate, tuple[int, int]]:
    doc_shingles, matches = shingles(text), {}
    for template in TEMPLATES:
        template_shingles = shingles(template.text)
        template_set, window_size = set(template_shingles), len(
            template_shingles
        ) + math.ceil(len(template_shingles) / 4)
        overlaps = [
            len(template_set & {*doc_shingles[i : i + window_size]})
            * (s in template_set)
            for i, s in enumerate(doc_shingles)
        ]
        if 100 * max(overlaps, default=0) >= 80 * len(template_set):
            matches[template] = max(overlaps), overlaps.index(max(overlaps))
    return matches


def test_windowed_lsh_matches_brute_force(index):
    rng, texts = random.Random(0), []
    for seed, template in enumerate(TEMPLATES * 3):
        notice = " ".join(template.text.split())
        notice = replace_random_words(
            notice, rng.randint(0, notice.count(" ") // 11), seed
        )
        texts.append(
            f"{generate_text(rng.randint(0, 90), seed)} {notice} {generate_text(rng.randint(0, 9), -1)}"
        )
    matches_by_row = index.contained(pa.array(texts))
    assert len(matches_by_row) > len(TEMPLATES) * 2
    for row_index, text in enumerate(texts):
        matches = {
            entry.template: match[:2]
            for entry, match in matches_by_row.get(row_index, [])
        }
        assert matches == compute_containment_brute_force(text)


def test_lsh_bands_meet_false_negative_bound_and_prune_candidates(index):
    for size_class in index.classes:
        assert (1 - size_class.least_similarity**BAND_ROWS) ** size_class.bands <= 1e-5
    largest_class = max(index.classes, key=lambda size_class: len(size_class.wordings))
    candidate_counts = [
        len(largest_class.retrieve(entry.shingles)) for entry in largest_class.wordings
    ]
    assert (
        min(candidate_counts) >= 1
        and sum(candidate_counts) < len(candidate_counts) ** 2 / 2
    )


def test_distinguishes_similar_license_templates(index):
    texts = [
        f"{generate_text(20, 1)}\n{template.text.upper()}\n{generate_text(20, 2)}"
        for template in TEMPLATES
    ]
    for template, matches in zip(TEMPLATES, index.scan(pa.array(texts)).to_pylist()):
        span_end = 20 + len(plain_words(template.text))
        assert [tuple(match.values()) for match in matches] == [
            (*template[:2], 1.0, 20, span_end)
        ]


def test_scan_preserves_edge_case_rows_and_columns():
    long_text = f"{generate_text(300_000, 0)} {MIT_GRANT} {generate_text(5, 1)} All rights reserved."
    texts = [
        None,
        "",
        "all rights",
        "reserved",
        long_text,
        *["Licensed under CC BY-NC 4.0."] * 2,
    ]
    docs_df = with_conflicting_columns(documents(texts, [0, 1, 2, 3, None, 5, 5]))
    docs_df = docs_df.withColumnRenamed("n", "licenses")
    scanned_df = scan_licenses(docs_df)
    assert rows_of(scanned_df, "doc_id", "licenses.license", "license_terms") == [
        (None, ["MIT", "All-Rights-Reserved"], "proprietary"),
        *((doc_id, [], None) for doc_id in range(4)),
        *[(5, ["CC-BY-NC-4.0"], "restricted")] * 2,
    ]
    assert set(CONFLICTING_COLUMNS) - set(scanned_df.columns) == {
        "n"
    } and "Exchange" not in get_physical_plan(scanned_df)


def test_handles_empty_inputs_and_rejects_short_templates():
    assert scan_licenses(documents([])).isEmpty()
    assert rows_of(scan_licenses(documents([MIT_GRANT]), []), "licenses") == [([],)]
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents([]), [LicenseTemplate("X", "permissive", "too short")])
