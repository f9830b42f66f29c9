"""Tests for license detection. All files, copyright holders and notices are synthetic."""

import math
import textwrap

import pytest

from platbook.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from platbook.llm.licenses import scan_licenses
from tests.llm.samples import documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "doc_id long, path string, text string"


def longest_license_template(license_id: str) -> str:
    return max((template for key, template in TEMPLATES if key == license_id), key=len)


def make_source_with_header(license_text: str) -> str:
    header = f"Copyright (C) 2001 Ann Example\n\n{textwrap.fill(license_text, 60)}"
    return textwrap.indent(header, "# ", lambda _: True) + "\n\nprint('hello')\n"


def test_detects_every_template_in_a_wrapped_comment(spark):
    rows = [
        (doc_id, f"{doc_id}.py", make_source_with_header(template))
        for doc_id, (_, template) in enumerate(TEMPLATES)
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, rows, SCHEMA)), "doc_id", "license"
    )
    assert actual == [
        (doc_id, license_id) for doc_id, (license_id, _) in enumerate(TEMPLATES)
    ]


def test_files_inherit_from_nearest_recognized_license_file(spark):
    bsd_text = longest_license_template("BSD-3-Clause")
    for clause_number in "123":
        bsd_text = bsd_text.replace(f" {clause_number}. ", f"\n\n{clause_number}. ")
    cases = [
        (
            "app/LICENSE",
            f"MIT License\n\n{longest_license_template('MIT')}",
            "MIT",
            "app/LICENSE",
            "license_file",
        ),
        ("app/a/b/c.py", "pass", "MIT", "app/LICENSE", "inherited"),
        ("app/a/LICENCE.md", generate_text(1, 80), "MIT", "app/LICENSE", "inherited"),
        (
            "app/lib/COPYING",
            f"All rights reserved.\n\n{bsd_text}",
            "BSD-3-Clause",
            "app/lib/COPYING",
            "license_file",
        ),
        ("app/lib/x/y.c", None, "BSD-3-Clause", "app/lib/COPYING", "inherited"),
        ("app/lib/x/y.c", None, "BSD-3-Clause", "app/lib/COPYING", "inherited"),
        (
            "app/lib/z.c",
            "// SPDX-License-Identifier: GPL-2.0\nint z;",
            "GPL-2.0",
            "app/lib/z.c",
            "notice",
        ),
        ("app/library.txt", "", "MIT", "app/LICENSE", "inherited"),
        (
            "apple/notes.txt",
            "My driving licence gives me permission to park here.",
            None,
            None,
            None,
        ),
        (
            "book.txt",
            f"{generate_text(2, 30_000)}\nLicensed under CC BY-NC 4.0.\nend",
            "CC-BY-NC-4.0",
            "book.txt",
            "notice",
        ),
        (
            "dual/LICENSE-A",
            "Released under the ISC License.",
            "ISC",
            "dual/LICENSE-A",
            "license_file",
        ),
        (
            "dual/LICENSE-B",
            "Released under the ISC License.",
            "ISC",
            "dual/LICENSE-B",
            "license_file",
        ),
        ("dual/main.rs", "", "ISC", "dual/LICENSE-B", "inherited"),
        (
            None,
            "Copyright (c) 2020 Example Ltd. ALL RIGHTS RESERVED.",
            ALL_RIGHTS_RESERVED,
            None,
            "notice",
        ),
        (None, None, None, None, None),
    ]
    result = scan_licenses(
        documents(spark, [(None, *case[:2]) for case in cases], SCHEMA)
    )
    expected = [(path, *license_fields) for path, _, *license_fields in cases]
    assert_same_rows(
        collect_sorted_rows(result, "path", "license", "license_path", "origin"),
        expected,
    )


def test_detects_notice_embedded_in_a_longer_line(spark):
    cc0_text = (
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose\n\nThe laws of most jurisdictions "
        "throughout the world automatically confer\nexclusive Copyright and Related Rights (defined below) upon the "
        'creator\nand subsequent owner(s) (each and all, an "owner") of an original work of\nauthorship and/or a '
        f'database (each, a "Work").\n\n{generate_text(3, 300)}'
    )
    cases = [
        (
            license_id,
            f"{' '.join(generate_text(1, 30).split())} {template} {generate_text(2, 30)}",
        )
        for license_id, template in TEMPLATES
    ]
    cases += [
        (
            "MIT",
            "This project is licensed under the MIT License - see the LICENSE file for details.",
        ),
        ("CC0-1.0", cc0_text),
        (
            None,
            "The pilot was licensed under the laws of the state, and released under a caution that same day.",
        ),
        (
            None,
            "Our essay asks why so many people say that the MIT License is short and easy to read.",
        ),
    ]
    rows = [
        (doc_id, f"{doc_id}/LICENSE", text) for doc_id, (_, text) in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, rows, SCHEMA)), "doc_id", "license"
    )
    assert actual == [
        (doc_id, license_id) for doc_id, (license_id, _) in enumerate(cases)
    ]


def test_cosine_similarity_uses_tfidf_weights(spark):
    templates = [("A", "free red"), ("B", "free blue blue")]
    rows = [(1, "LICENSE", "free blue green"), (2, "/deep/file", "")]
    idf = 1 + math.log(3 / 2)
    sublinear_tf = 1 + math.log(2)
    cosine = (1 + idf * sublinear_tf * idf) / (
        math.hypot(1, idf, 1) * math.hypot(1, sublinear_tf * idf)
    )
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, rows, SCHEMA), templates, cues=["free"]),
        "license",
        "cosine",
    )
    assert actual == [("B", round(cosine, 6))] * 2


def test_rejects_template_without_a_matching_cue(spark):
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(documents(spark, [], SCHEMA), [("A", "do as you like")])
