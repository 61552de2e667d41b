"""Tests for license detection, using synthetic notices and a brute-force pairwise reference."""

import itertools
import random
import re
import textwrap

import pytest

from ridelake.llm import jobs
from ridelake.llm.license_templates import TEMPLATES
from ridelake.llm.licenses import (
    match_license_passages,
    match_license_runs,
    scan_licenses,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    frame,
    get_physical_plan,
    generate_text,
    sample_rows,
)
from tests.support import assert_rows_equal, collect_rows, get_sample_dir


def full_text(name: str) -> str:
    return max(
        (template for license_id, template in TEMPLATES if license_id == name), key=len
    )


def test_detects_notices_headers_and_full_texts(spark):
    header = textwrap.fill(
        full_text("Apache-2.0"), 50, initial_indent="# ", subsequent_indent="# "
    )
    cases = {
        "This small library is DISTRIBUTED under the terms of the MIT licence!": [
            "MIT"
        ],
        f"{generate_text(1)}\nLicensed under CC BY-NC-SA 4.0\n{generate_text(2)}": [
            "CC-BY-NC-SA-4.0"
        ],
        "Available under CC BY 4.0.": ["CC-BY-4.0"],
        "// SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1"],
        "Copyright 2020 Example. All rights reserved. Released under GPLv2.": [
            "GPL-2.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"# Copyright 2020 Example\n#\n{header}\n\n{generate_text(3, 300)}": [
            "Apache-2.0"
        ],
        "Copyright 1999 Example\n"
        + full_text("BSD-3-Clause").replace("copyright holder", "Example"): [
            "BSD-3-Clause"
        ],
        full_text("BSD-2-Clause"): ["BSD-2-Clause"],
        "This work is licensed under the Example License.": [],
        "The pilot was licensed under the old rules, and studied at MIT.": [],
    }
    licenses_df = scan_licenses(frame(spark, enumerate(cases)))
    assert_rows_equal(
        licenses_df.select("doc_id", "licenses"), enumerate(cases.values())
    )
    assert not any(
        node in get_physical_plan(licenses_df)
        for node in ("Python", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_filter_preserves_all_matches(spark, threshold):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(14))) for _ in range(630)]
    templates = [(f"L{idx % 7}", text) for idx, text in enumerate(texts[:30])]
    bigrams = {text: set(itertools.pairwise(text.split())) for text in texts}
    expected = []
    for doc_id, text in enumerate(texts):
        scores = [
            (
                -2
                * len(bigrams[text] & bigrams[template])
                / (len(bigrams[text]) + len(bigrams[template]) or 1),
                name,
            )
            for name, template in templates
        ]
        if -min(scores)[0] >= threshold:
            expected.append((doc_id, text, min(scores)[1], -min(scores)[0]))
    assert_rows_equal(
        match_license_passages(
            frame(spark, enumerate(texts)), templates, threshold=threshold
        ),
        expected,
    )


def test_detects_licenses_embedded_in_long_texts(spark):
    def format_as_paragraphs(name: str) -> str:
        return re.sub(r" (?=[123]\. |THIS SOFTWARE IS)", "\n\n", full_text(name))

    bsd_text = format_as_paragraphs("BSD-3-Clause")
    cases = {
        f"\n\n{bsd_text}\n\n": ["BSD-3-Clause"],
        f"\n\n{format_as_paragraphs('BSD-2-Clause')}\n\n": ["BSD-2-Clause"],
        **{
            f"\n{textwrap.fill(full_text(name), 78)}\n": [name]
            for name in ("GPL-3.0", "LGPL-2.1", "MIT", "ISC", "MPL-2.0")
        },
        " and it is released under the MIT licence while ": ["MIT"],
        " text available under CC BY-NC-SA 4.0 code released under GPLv3 ": [
            "CC-BY-NC-SA-4.0",
            "GPL-3.0",
        ],
        f" {bsd_text}\n\n{bsd_text} {full_text('ISC')} ": ["BSD-3-Clause", "ISC"],
        f" {bsd_text.replace('the copyright holder', 'Example (all rights reserved)')} ": [
            "BSD-3-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
        "\nSPDX-License-Identifier: EPL-2.0\n": [],
        " licensed under the Apache License, Version 1.1 ": [],
    }
    texts = [
        f"{generate_text(1, 248)}{notice}{generate_text(2, 248)}" for notice in cases
    ]
    licenses_df = scan_licenses(frame(spark, enumerate(texts)))
    assert_rows_equal(
        licenses_df.select("doc_id", "licenses"), enumerate(cases.values())
    )


def test_adjacent_license_texts_match_separately(spark):
    names = ["BSD-3-Clause"] * 12 + ["BSD-2-Clause", "ISC"]
    matches_df = match_license_runs(
        frame(spark, [(1, " ".join(map(full_text, names)))])
    )
    assert_rows_equal(
        matches_df.select("license", "dice"), [(name, 1.0) for name in names]
    )


def test_detects_every_template_mid_sentence(spark):
    texts = [
        f"{'before ' * 300}{template}{' after' * 300}" for _, template in TEMPLATES
    ]
    licenses_df = scan_licenses(frame(spark, enumerate(texts))).select(
        "doc_id", "licenses", "dice"
    )
    assert_rows_equal(
        licenses_df,
        [(doc_id, [name], 1.0) for doc_id, (name, _) in enumerate(TEMPLATES)],
    )


def test_detects_matching_span_at_any_offset(spark):
    dice_by_span = {"a b c d e f g": 1.0, "a b c x d e f g": 10 / 13}
    cases = [
        (span, offset, suffix_len)
        for span in dice_by_span
        for offset in range(110)
        for suffix_len in (0, 1, 70)
    ]
    texts = [
        " ".join([*map(str, range(offset)), span, *map(str, range(suffix_len))])
        for span, offset, suffix_len in cases
    ]
    licenses_df = scan_licenses(
        frame(spark, enumerate(texts)), [("L", "a b c d e f g")], threshold=0.75
    )
    expected = [
        (doc_id, ["L"], "L", dice_by_span[span], span)
        for doc_id, (span, _, _) in enumerate(cases)
    ]
    assert_rows_equal(licenses_df, expected)


def test_handles_edge_case_rows_and_ties(spark):
    notices = [
        (6, "Released under MIT"),
        (6, "Released under ISC"),
        (6, "Released under ISC"),
    ]
    unmatched = [
        (doc_id, [], None, None, None) for doc_id in dict(EDGE_CASE_ROWS) if doc_id != 6
    ]
    assert_rows_equal(
        scan_licenses(frame(spark, [*EDGE_CASE_ROWS, *notices])),
        [(6, ["ISC", "MIT"], "ISC", 1.0, "Released under ISC"), *unmatched],
    )


def test_empty_documents_or_templates(spark):
    assert collect_rows(scan_licenses(frame(spark, []))) == []
    assert_rows_equal(
        scan_licenses(frame(spark, [(1, "All rights reserved")]), []),
        [(1, [], None, None, None)],
    )


def test_detects_all_license_notices_in_sample(spark):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    detected = dict(
        collect_rows(
            jobs.document_licenses(spark, get_sample_dir("sf0.01")).select(
                "doc_id", "licenses"
            )
        )
    )
    for doc_id, text in sample_rows("documents", "doc_id", "text", scale="sf0.01"):
        assert {
            license_by_notice[line]
            for line in text.split("\n")
            if line in license_by_notice
        } <= set(detected[doc_id].split(","))
        assert (
            not detected[doc_id] or "licens" in text.lower() or "rights" in text.lower()
        )
