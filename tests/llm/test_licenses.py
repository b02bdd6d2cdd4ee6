"""Test license matching and inheritance. All files and copyright holders are synthetic."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from feedsieve.llm.license_templates import RIGHTS_RESERVED, SPDX_TAG, TEMPLATES
from feedsieve.llm.licenses import UNKNOWN, scan_licenses
from tests.llm.support import documents, generate_prose
from tests.support.compare import assert_same_rows

LICENSE_TEXTS = dict(reversed(TEMPLATES))


def run_license_scan(spark, files: list[tuple], **options):
    rows = [(doc_id, text, path) for doc_id, (path, text) in enumerate(files)]
    return scan_licenses(documents(spark, rows, ", path string"), **options)


def header(license_id: str, comment_prefix: str) -> str:
    lines = ["Copyright 2020 Nobody Ltd.", "All rights reserved.", ""]
    lines += textwrap.wrap(" ".join(LICENSE_TEXTS[license_id].split()), 70)
    return "".join(f"{comment_prefix} {line}\n" for line in lines) + generate_prose(
        1, 2000
    )


def reference_cosine_similarities(text: str) -> list[float]:
    def count_terms(passage: str) -> Counter:
        words = re.findall(r"[a-z]+|\d+(?:\.\d+)?", passage.lower())
        return Counter([*words, *zip(words, words[1:])])

    def normalized_tfidf(passage: str) -> dict:
        weights = {
            term: (1 + math.log(n))
            * (1 - math.log(doc_freq[term] / len(TEMPLATES) or 1))
            for term, n in count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    doc_freq = Counter(
        term for _, template in TEMPLATES for term in count_terms(template)
    )
    text_vector = normalized_tfidf(text)
    template_vectors = [normalized_tfidf(template) for _, template in TEMPLATES]
    return [
        sum(weight * text_vector.get(term, 0) for term, weight in vector.items())
        for vector in template_vectors
    ]


def test_embedded_notices_match_brute_force_cosine_similarity(spark):
    notices = {
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Distributed under the GNU General Public License version 2": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "(c) Nobody. All rights reserved.": RIGHTS_RESERVED,
        "She lost her driving license under the seat of the car.": None,
    }
    result_df = run_license_scan(
        spark,
        [
            (None, f"{generate_prose(1, 5000)}\n{notice}\n{generate_prose(2)}")
            for notice in notices
        ],
    )
    for row, (notice, expected) in zip(
        sorted(result_df.collect()), notices.items(), strict=True
    ):
        assert row.license == expected
        max_similarity = max(
            max(reference_cosine_similarities(passage))
            for passage in [notice, *notice.split(". ")]
        )
        assert not expected or row.similarity == pytest.approx(max_similarity, abs=1e-6)


def test_surrounding_text_does_not_lower_notice_similarity(spark):
    notice = "The code is released under the MIT License."
    texts = [
        f"{generate_prose(1)} {notice} {generate_prose(2)}",
        f'{generate_prose(1)} "{notice}" {generate_prose(2)}',
        f"{generate_prose(1)[:-1]}。{notice[:-1]}。{generate_prose(2)}",
        f"{generate_prose(1)[:-1]}\n{notice} {generate_prose(2)}",
        f"{generate_prose(1)} {textwrap.fill(notice, 30)} {generate_prose(2)}",
    ]
    result_df = run_license_scan(spark, [(None, text) for text in texts]).select(
        "license", "similarity"
    )
    expected = (
        "MIT",
        pytest.approx(max(reference_cosine_similarities(notice)), abs=1e-6),
    )
    assert list(map(tuple, result_df.collect())) == [expected] * len(texts)


def test_notices_without_legal_keywords_override_inherited_license(spark):
    cc0_text = (
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{generate_prose(1, 900)}"
    )
    file_tree = [
        ("LICENSE", LICENSE_TEXTS["MIT"], "MIT"),
        ("a", f"{generate_prose(2)}\nReleased under CC-BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("b", "CC-BY-SA 4.0", "CC-BY-SA-4.0"),
        (
            "c",
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
        ),
        ("free/LICENSE", cc0_text, "CC0-1.0"),
        ("free/x", generate_prose(3), "CC0-1.0"),
    ]
    result_df = run_license_scan(spark, [file[:2] for file in file_tree])
    assert_same_rows(
        result_df.select("path", "license"),
        [(path, license_id) for path, _, license_id in file_tree],
    )


@pytest.mark.parametrize("min_similarity", [0.2, 0.55, 0.9])
def test_matches_all_fragments_meeting_similarity_threshold(spark, min_similarity):
    rng, expected = random.Random(1), {}
    for _, template in TEMPLATES * 3:
        words = template.split()
        start, end = sorted(rng.sample(range(len(words) + 1), 2))
        fragment = "-".join(words[start:end])
        similarity, (_, best_template) = max(
            zip(reference_cosine_similarities(fragment), TEMPLATES)
        )
        if not best_template.startswith(SPDX_TAG):
            expected[fragment] = similarity if similarity >= min_similarity else None
    result_df = run_license_scan(
        spark, [(None, text) for text in expected], min_similarity=min_similarity
    )
    similarities = [row.similarity for row in sorted(result_df.collect())]
    assert any(similarities) and similarities == pytest.approx(
        [*expected.values()], abs=1e-6
    )


def test_custom_templates_match_at_threshold_without_legal_keywords(spark):
    result_df = run_license_scan(
        spark, [("a", "Share it!")], templates=[("Own", "share it")], min_similarity=1.0
    )
    assert_same_rows(result_df.select("license", "similarity"), [("Own", 1.0)])


def test_distinguishes_similar_licenses_in_wrapped_headers(spark):
    license_ids = sorted(LICENSE_TEXTS.keys() - {RIGHTS_RESERVED})
    files = [
        (license_id, header(license_id, prefix))
        for license_id in license_ids
        for prefix in ("#", " *")
    ]
    assert_same_rows(
        run_license_scan(spark, files).select("path", "license"),
        [(p, p) for p, _ in files],
    )


def test_spdx_tags_resolve_to_known_license_or_unknown(spark):
    tags = {
        license_id: license_id
        for license_id in LICENSE_TEXTS.keys() - {RIGHTS_RESERVED}
    }
    tags |= {"GPL-2.0-only": "GPL-2.0", "LGPL-3.0-or-later": "LGPL-3.0"}
    tags |= dict.fromkeys(["Zlib", "EPL-2.0", "BUSL-1.1", "SSPL-1.0"], UNKNOWN)
    tags |= dict.fromkeys(
        ["Apache-1.1", "MPL-1.1", "BSD-4-Clause", "CC-BY-NC-3.0"], UNKNOWN
    )
    files = [
        (tag, f"// SPDX-License-Identifier: {tag}\n{generate_prose(1)}") for tag in tags
    ]
    assert_same_rows(
        run_license_scan(spark, files).select("path", "license"), list(tags.items())
    )


def test_nearest_license_file_is_inherited(spark, both_plans):
    mit = LICENSE_TEXTS["MIT"]
    apache = "Apache License\nVersion 2.0, January 2004\n\n" + generate_prose(1, 900)
    file_tree = [
        ("LICENSE", mit, "MIT", "license_file", None),
        ("top.txt", None, "MIT", "inherited", ""),
        ("a/COPYING.md", apache, "Apache-2.0", "license_file", None),
        ("/a//b/c/deep.py", "", "Apache-2.0", "inherited", "a"),
        ("a/b/own.c", header("ISC", "//"), "ISC", "notice", None),
        (
            "a/b/tagged.c",
            "/* SPDX-License-Identifier: GPL-2.0 */",
            "GPL-2.0",
            "notice",
            None,
        ),
        (
            "a/b/foreign.c",
            "// SPDX-License-Identifier: SSPL-1.0",
            UNKNOWN,
            "notice",
            None,
        ),
        ("ab/beside.txt", generate_prose(2), "MIT", "inherited", ""),
        ("a/dual/LICENSE-MIT", mit, "MIT", "license_file", None),
        ("a/dual/LICENSE-MIT", mit, "MIT", "license_file", None),
        ("a/dual/licence.txt", LICENSE_TEXTS["ISC"], "ISC", "license_file", None),
        ("a/dual/x", generate_prose(3), "ISC AND MIT", "inherited", "a/dual"),
        ("a/secret/LICENSE", None, UNKNOWN, "license_file", None),
        ("a/secret/x", generate_prose(4), UNKNOWN, "inherited", "a/secret"),
        ("a/LICENSES/x", generate_prose(5), "Apache-2.0", "inherited", "a"),
        (None, generate_prose(6), None, "none", None),
    ]
    result_df = run_license_scan(spark, [file[:2] for file in file_tree])
    expected = [(path, *fields) for path, _, *fields in file_tree]
    assert_same_rows(
        result_df.select("path", "license", "origin", "license_folder"), expected
    )


def test_custom_template_ties_resolve_to_first(spark):
    templates = [
        ("First", "licensed for tests only"),
        ("Second", "licensed for tests only"),
    ]
    docs_df = documents(
        spark, [(None, "Licensed for tests only.", "a")], ", path string"
    )
    assert_same_rows(
        scan_licenses(docs_df, templates), [(None, "a", "First", "notice", 1.0, None)]
    )


def test_empty_table(spark):
    assert run_license_scan(spark, []).isEmpty()
